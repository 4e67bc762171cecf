"""Requests of all routes applied batch by batch, however the log is cut.  They are made up for the tests."""

import pytest

from tavola.schema import TABLE_NAMES
from tavola.sources.tables import write_tables
from tavola.streaming import apply
from tests import builders as b
from tests.test_replay import ADMIN, EXPECTED, REQUESTS


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """The tables that the requests start from, as files."""
    folder = str(tmp_path_factory.mktemp("stored"))
    write_tables(b.tables(
        spark, restaurants=[b.restaurant(1)], app_users=[b.user(1, "a@example.com", "admin", 1), b.user(2, "c@example.com")],
        menus=[b.menu(1, 1)], dishes=[b.dish(1, 1), b.dish(2, 1)]), folder)
    return folder


def rows(tables):
    return {name: sorted(map(str, table.collect())) for name, table in tables.items()}


def ingest(spark, source, folder, *cuts):
    edges = [0, *cuts, len(REQUESTS)]
    for epoch, (low, high) in enumerate(zip(edges, edges[1:])):
        # The last request of the batch before is delivered again.
        apply.ingest_batch(spark, source, folder, b.log(spark, *REQUESTS[max(0, low - 1):high]), epoch)


def found(spark, folder):
    return {r["seq"]: (r["status"], r["id"], r["total"]) for r in apply.read_outcomes(spark, folder, routed=True).collect()}


def test_cuts_and_stops_change_nothing(spark, source, tmp_path, monkeypatch):
    one, other = str(tmp_path / "one"), str(tmp_path / "other")
    ingest(spark, source, one, 7)
    assert found(spark, one) == EXPECTED
    after = rows(apply.current_tables(spark, source, one))

    write = apply._write_batch

    def stop(df, folder, name, epoch):
        if (name, epoch) == ("outcomes", 1):
            raise InterruptedError
        write(df, folder, name, epoch)

    monkeypatch.setattr(apply, "_write_batch", stop)
    with pytest.raises(InterruptedError):
        ingest(spark, source, other, 13)
    before = rows(apply.current_tables(spark, source, other))
    assert before == rows(apply.current_tables(spark, source, other, 1)) != after
    monkeypatch.undo()
    apply.ingest_batch(spark, source, other, b.log(spark, *REQUESTS[13:]), 1)
    assert found(spark, other) == EXPECTED
    assert rows(apply.current_tables(spark, source, other)) == after


def test_a_small_batch_reads_and_writes_only_what_it_reaches(spark, tmp_path):
    source, folder = str(tmp_path / "stored"), str(tmp_path / "out")
    users = [b.user(1, "a@example.com", "admin", 1)] + [b.user(i, f"u{i}@example.com") for i in range(2, 40)]
    write_tables(b.tables(
        spark, restaurants=[b.restaurant(1)], app_users=users, menus=[b.menu(1, 1)], dishes=[b.dish(1, 1), b.dish(2, 1)],
        reservations=[b.reservation(i, i, 1) for i in range(2, 40)], food_orders=[b.order(i, i, 1) for i in range(2, 40)],
        order_lines=[b.line(i, i, 1 + i % 2) for i in range(2, 40)]), source)
    batch = b.log(spark, b.request(1, "DELETE /users/:id", "/users/7", ADMIN), b.request(2, "DELETE /reservations/:id", "/reservations/9", ADMIN),
                  b.request(3, "DELETE /menus/:menuId/dishes/:id", "/menus/1/dishes/2", ADMIN))
    apply.ingest_batch(spark, source, folder, batch, 0)
    assert {k: v[0] for k, v in found(spark, folder).items()} == {1: 200, 2: 200, 3: 500}
    written = {name: sorted((r.id, r.deleted) for r in spark.read.parquet(f"{folder}/changes/{name}").collect()) for name in TABLE_NAMES}
    assert written == {"restaurants": [], "app_users": [(7, True)], "menus": [], "dishes": [], "reservations": [(7, True), (9, False)],
                       "food_orders": [(7, True)], "order_lines": [(7, True)]}
    now = apply.current_tables(spark, source, folder)
    assert [now.app_users.count(), now.reservations.count(), now.food_orders.count(), now.order_lines.count()] == [38, 37, 37, 37]
    assert [r.status for r in now.reservations.where("id = 9").collect()] == ["cancelled"]

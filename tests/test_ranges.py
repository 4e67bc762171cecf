"""Changes merged into tables that are stored in ranges of ids."""

import os

from tavola.plans import jobs
from tavola.sources.changes import rows_to_merge
from tavola.sources.ranges import merge_ranges, read_ranges, write_ranges
from tavola.sources.tables import read_tables
from tests import builders as b


def files(target, name):
    return {os.path.join(top, f) for top, _, names in os.walk(os.path.join(target, f"{name}.parquet")) for f in names if f.endswith(".parquet")}


def test_a_change_rewrites_only_its_own_range(spark, tmp_path):
    target = str(tmp_path / "stored")
    write_ranges(b.tables(spark, menus=[b.menu(i, 1) for i in range(1, 40)], restaurants=[b.restaurant(1)]), target, 10)
    before = {name: files(target, name) for name in ("menus", "restaurants")}
    after = b.tables(spark, menus=[b.menu(i, 1) for i in range(1, 10)] + [b.menu(15, 1, name="New"), b.menu(41, 2)]).menus
    changed = rows_to_merge(spark.createDataFrame([(i,) for i in [15, 41, *range(30, 40)]], "id long"), after)
    for _ in range(2):
        merge_ranges({"menus": changed}, target, 10)
        menus = {r.id: r.name for r in read_ranges(spark, target).menus.collect()}
        assert sorted(menus) == [*range(1, 30), 41] and menus[15] == "New" and menus[16] == "Carta"
    kept = before["menus"] & files(target, "menus")
    assert {os.path.basename(os.path.dirname(f)) for f in kept} == {"id_range=0", "id_range=2"}
    assert files(target, "restaurants") == before["restaurants"]


def test_changes_of_logged_requests_lead_from_the_stored_tables_to_the_new_ones(spark, sf001, tmp_path):
    target = str(tmp_path / "stored")
    old = read_tables(spark, sf001)
    write_ranges(old, target)
    changes = jobs.upsert_table_changes(spark, sf001, target).collect()
    kinds = {(r.table_name, r.change) for r in changes}
    assert {("reservations", "update"), ("app_users", "delete"), ("food_orders", "insert"), ("order_lines", "insert")} <= kinds
    for name, now in read_ranges(spark, target).items():
        was = {r.id: r for r in getattr(old, name).collect()}
        rows = {r.id: r for r in now.collect()}
        found = {i: "insert" if i not in was else "delete" if i not in rows else "update" for i in was.keys() | rows.keys() if was.get(i) != rows.get(i)}
        assert found == {r.id: r.change for r in changes if r.table_name == name}, name

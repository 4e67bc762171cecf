"""The value returned by operators that change tables."""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.sources.tables import Tables


@dataclasses.dataclass(frozen=True)
class Result:
    """New tables and one outcome per request.

    ``outcomes`` has columns ``seq bigint, status int, reason string,
    id bigint``.  ``status`` is the HTTP status the service answers with;
    ``reason`` a short code naming the failed check (null on success).
    ``changed`` names the tables that may differ from the input.  Where an
    operator only adds rows to a table, ``added`` holds them by its name, so
    that a writer can append them and leave the stored rows alone.
    """

    tables: Tables
    outcomes: DataFrame
    changed: tuple = ()
    added: dict = dataclasses.field(default_factory=dict)


def decide(checks, ok_status: int, ok_reason=None):
    """Evaluate ordered checks; the first failing one decides.

    ``checks`` is a list of ``(failed, status, reason)`` where ``failed`` is
    a boolean Column (null counts as not failed).  Returns ``(status,
    reason)`` Columns.
    """
    status = None
    reason = None
    for failed, code, why in checks:
        cond = F.coalesce(failed, F.lit(False))
        if status is None:
            status = F.when(cond, F.lit(code))
            reason = F.when(cond, F.lit(why))
        else:
            status = status.when(cond, F.lit(code))
            reason = reason.when(cond, F.lit(why))
    if status is None:
        return F.lit(ok_status), F.lit(ok_reason).cast("string")
    return (status.otherwise(F.lit(ok_status)).cast("int"),
            reason.otherwise(F.lit(ok_reason)).cast("string"))


def outcome_columns(seq: Column, status: Column, reason: Column, id_: Column):
    return [seq.cast("bigint").alias("seq"), status.cast("int").alias("status"),
            reason.cast("string").alias("reason"), id_.cast("bigint").alias("id")]


def null_safe(c: Column) -> Column:
    """A predicate where null counts as false (a null comparison denies)."""
    return F.coalesce(c, F.lit(False))

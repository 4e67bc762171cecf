"""Repair of conversations whose turns were lost, repeated, emptied, cut off or mislabelled.

A sound conversation may start with a system turn and then alternates between user and
assistant, ending with the assistant.  Every damaged one is turned into a sound one by the
cheapest edits: keep a turn (K), give it the other role (R), delete it (D) or insert an empty
turn (I).

What must be done depends only on the roles and faults of the turns, one character each.
These signatures are few and end alike, so they are kept in an automaton that shares
suffixes: signatures sorted from the end visit each suffix once, and the cheapest way on from
there is worked out once per suffix and grammar state for all conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tavola.session import cut_lineage

RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: Grammar states by what came last: nothing, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The turn that an edit may put next, and the state after it.
NEXT = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
KEEPS = {(START, "s"): SYSTEM} | {(state, role[0]): after for state, (role, after) in NEXT.items()}
NEVER = 1 << 60
#: Signature characters: the role's initial (``-`` for any other) if the turn is whole, in capitals
#: (``+``) if it is cut off, and ``x`` if it has to go.
MUST_GO = "x"

Node = tuple[tuple[int, str], ...]


def _with_inserts(costs: list[tuple[int, str]]) -> Node:
    """Allow empty turns to be inserted first; the smaller letter wins among equal costs."""
    for _ in NEXT:
        costs = [min(costs[state], (costs[NEXT[state][1]][0] + INSERT, "I")) for state in NEXT]
    return tuple(costs)


#: The cheapest way on after the last turn, for each grammar state: its cost and first edit.
END: Node = _with_inserts([(0, ""), (NEVER, ""), (NEVER, ""), (0, "")])


def before(symbol: str, after: Node) -> Node:
    """The cheapest way on from a turn, given that from the next turn.

    Edits start with different letters, so the least letter of minimal cost also starts the
    least of all cheapest edit strings.
    """
    costs = []
    cut_off = CUT_OFF if symbol.isupper() or symbol == "+" else 0
    for state in NEXT:
        ways = [(after[state][0] + DELETE, "D")]
        if symbol != MUST_GO:
            ways.append((after[NEXT[state][1]][0] + RELABEL + cut_off, "R"))
            kept = KEEPS.get((state, symbol.lower()))
            if kept is not None:
                ways.append((after[kept][0] + cut_off, "K"))
        costs.append(min(ways))
    return _with_inserts(costs)


def cheapest_edits(signature: str, path: list[Node]) -> tuple[int, str]:
    """Cost and edits of a signature; ``path`` holds the node of each of its suffixes, shortest first."""
    state, at, edits = START, len(signature), []
    while (edit := path[at][state][1]):
        edits.append(edit)
        if edit in "IR":
            state = NEXT[state][1]
        elif edit == "K":
            state = KEEPS[state, signature[-at].lower()]
        at -= edit != "I"
    return path[-1][START][0], "".join(edits)


def solve(signatures: Iterator[str]) -> Iterator[tuple[str, int, str]]:
    """Solve signatures in the order of their reversed characters; neighbours share the path of their common suffix."""
    previous, path = "", [END]
    for signature in signatures:
        backwards = signature[::-1]
        shared = 0
        for a, b in zip(previous, backwards):
            if a != b:
                break
            shared += 1
        del path[shared + 1:]
        for symbol in backwards[shared:]:
            path.append(before(symbol, path[-1]))
        previous = backwards
        yield signature, *cheapest_edits(signature, path)


def _solve_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    solved: list[tuple[str, int, str]] = []
    for row in solve(s for batch in batches for s in batch["signature"]):
        solved.append(row)
        if len(solved) == 10_000:
            yield pd.DataFrame(solved, columns=["signature", "cost", "audit"])
            solved = []
    yield pd.DataFrame(solved, columns=["signature", "cost", "audit"])


def _hash_repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hash each repaired conversation as its turns stream by, the row with its edits first."""
    digest, edits, at, state, conv, turns = None, "", 0, START, None, 0

    def write(role: str, text: str) -> None:
        nonlocal turns
        digest.update(("\n" if turns else "").encode() + f"{role}:{text}".encode("utf-8", "replace"))
        turns += 1

    def insert() -> None:
        nonlocal at, state
        while edits[at:at + 1] == "I":
            role, state = NEXT[state]
            write(role, "")
            at += 1

    done: list[tuple] = []
    for batch in batches:
        for key, audit, role, text in zip(batch["conv"], batch["audit"], batch["role"], batch["text"]):
            if audit is not None:
                if digest:
                    done.append((conv, digest.hexdigest()))
                digest, edits, at, state, conv, turns = hashlib.sha256(), audit, 0, START, key, 0
                insert()
                continue
            edit = edits[at]
            at += 1
            if edit == "R":
                role, state = NEXT[state]
                write(role, text)
            elif edit == "K":
                state = KEEPS[state, role[:1]]
                write(role, text)
            insert()
        yield pd.DataFrame(done, columns=["conv", "repaired_sha256"])
        done = []
    if digest:
        yield pd.DataFrame([(conv, digest.hexdigest())], columns=["conv", "repaired_sha256"])


def _symbols(initial: Column) -> Column:
    known = initial.isin("s", "u", "a")
    return (F.when(F.col("blank") | F.col("duplicate"), MUST_GO)
            .when(F.col("truncated"), F.when(known, F.upper(initial)).otherwise("+"))
            .otherwise(F.when(known, initial).otherwise("-")))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Find the faults of each conversation and its cheapest repair.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are taken by ``turn``, nulls first, ties by role and then by a hash of the text.
    Null roles and texts count as one space, and rows with a null ``conv_id`` are one
    conversation.  Roles are told apart by their first letter; turns of other or empty roles
    need a new one.  Each turn has one fault at most, the first of:

    - ``blank``: nothing but white space;
    - ``duplicate``: role and text were there earlier in the conversation;
    - ``truncated``: the text doesn't end in ``.``, ``!`` or ``?``.

    Returns ``conv_id``, ``gaps`` (turn numbers missing between the first and the last), the
    three counts, ``illegal`` (neighbours whose roles can't follow one another), ``cost``,
    ``audit`` (the edits, K, R, D or I; of equally cheap ones the first in ASCII order) and
    ``repaired_sha256`` (of the repaired turns as ``role:text`` lines).  No turns: no rows.

    Texts move once, and only to be hashed, which streams through any length of conversation.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    bare = F.regexp_replace("text", r"[\x20\x09-\x0D]+\z", "")
    light = rows.select("conv_id", "turn", "role", F.unhex(F.md5("text")).alias("digest"), (bare == "").alias("blank"),
                        (~F.substring(bare, -1, 1).isin(".", "!", "?")).alias("ends_early"))
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    light = (light.withColumn("duplicate", ~F.col("blank") & (F.row_number().over(same) > 1))
             .withColumn("truncated", ~F.col("blank") & ~F.col("duplicate") & F.col("ends_early")))
    initial = F.substring("role", 1, 1)
    numbers = F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn"))
    found = light.select("*", initial.alias("initial"), _symbols(initial).alias("symbol")).groupBy("conv_id").agg(
        F.coalesce(numbers, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col(fault)).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        F.array_sort(F.collect_list(F.struct(F.col("turn").isNotNull().alias("numbered"), F.coalesce("turn", F.lit(0)).alias("turn"),
                                             "role", "digest", "initial", "symbol"))).alias("turns"))
    pairs = F.arrays_zip(F.slice("turns.initial", 1, F.size("turns") - 1).alias("a"), F.slice("turns.initial", 2, F.size("turns")).alias("b"))
    found = cut_lineage(found.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated",
        F.size(F.filter(pairs, lambda p: ~F.concat(p["a"], p["b"]).isin("su", "ua", "au"))).cast("long").alias("illegal"),
        F.array_join("turns.symbol", "").alias("signature")))
    backwards = found.select("signature").distinct().withColumn("backwards", F.reverse("signature"))
    solved = (backwards.repartitionByRange("backwards").sortWithinPartitions("backwards").select("signature")
              .mapInPandas(_solve_batches, "signature string, cost long, audit string"))
    found = cut_lineage(found.join(solved, "signature").drop("signature"))
    nothing = F.lit(None).cast("string")
    lines = (found.select(F.struct("conv_id").alias("conv"), "audit", F.lit(None).cast("long").alias("turn"), nothing.alias("role"), nothing.alias("text"))
             .unionByName(rows.select(F.struct("conv_id").alias("conv"), nothing.alias("audit"), "turn", "role", "text")))
    hashes = (lines.repartition("conv").sortWithinPartitions("conv", F.col("audit").isNull(), "turn", "role", F.unhex(F.md5("text")))
              .select(F.to_json("conv").alias("conv"), "audit", "role", "text")
              .mapInPandas(_hash_repaired, "conv string, repaired_sha256 string"))
    return (found.withColumn("conv", F.to_json(F.struct("conv_id"))).join(hashes, "conv")
            .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"))

"""Conversation repair against a search over all edits.  All turns are made up for the test."""

import hashlib
import heapq
import itertools
import random
import re

from tavola.llm.conversations import repair_conversations, solve

SCHEMA = "conv_id long, turn long, role string, text string, audit int, conv string, symbol string"


def cheapest(rows):
    """The cheapest repair by trying edits in order of cost and letters.

    ``rows`` are (role, text, fault); returns cost, edits and the repaired turns.
    """
    queue, seen = [(0, "", 0, ())], set()
    while queue:
        cost, edits, at, out = heapq.heappop(queue)
        roles = "".join((r or " ")[0] for r, _ in out)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, out
        if not re.fullmatch("s?(ua)*u?", roles) or (at, roles[-1:], bool(roles)) in seen:
            continue
        seen.add((at, roles[-1:], bool(roles)))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 5, edits + "I", at, out + ((role, ""),)))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(queue, (cost + 2, edits + "D", at + 1, out))
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                heapq.heappush(queue, (cost + more, edits + "K", at + 1, out + ((role, text),)))
                for other in ("user", "assistant"):
                    heapq.heappush(queue, (cost + more + 1, edits + "R", at + 1, out + ((other, text),)))


def expected(rows):
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows = sorted((t is not None, t or 0, r, hashlib.md5(x.encode()).digest(), x) for t, r, x in rows)
    seen, faulty = set(), []
    for _, _, role, _, text in rows:
        bare = text.rstrip(" \t\n\v\f\r")
        fault = ("blank" if not bare else "duplicate" if (role, text) in seen
                 else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
        faulty.append((role, text, fault))
    turns = {r[1] for r in rows if r[0]}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    counts = tuple(sum(f == name for _, _, f in faulty) for name in ("blank", "duplicate", "truncated"))
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(faulty))
    cost, edits, out = cheapest(faulty)
    return (gaps, *counts, illegal, cost, edits, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest())


def test_repairs_are_the_cheapest_and_first_in_order(spark):
    rng = random.Random(5)
    texts = ["Good.", "Fine!", "cut of", "", " \n", None, "Why?  ", "é.", "x"]
    roles = ["user", "assistant", "system", "user", "assistant", None, "User", "", "tool"]
    convs = {None: [(0, "user", "Hi."), (1, "assistant", "Ho.")], 500: [(None, "user", "a.")] * 3}
    for conv in range(250):
        good = rng.random() < 0.5
        convs[conv] = [(rng.choice((None, turn, turn, turn, turn + 3)), ("user", "assistant")[turn % 2] if good else rng.choice(roles),
                        f"{turn}." if good and rng.random() < 0.8 else rng.choice(texts)) for turn in range(rng.randint(1, 7))]
    rows = [(c, *row, 1, "x", "y") for c, turns in convs.items() for row in turns]
    rng.shuffle(rows)
    got = {r.conv_id: tuple(r)[1:] for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got.keys() == convs.keys()
    for conv, turns in convs.items():
        assert got[conv] == expected(turns), (conv, turns)


def test_one_very_long_conversation(spark):
    rows = [(1, turn, ("user", "assistant")[turn % 2], f"Turn {turn}.", 1, "x", "y") for turn in range(20_001)]
    (got,) = repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    text = "\n".join(f"{r[2]}:{r[3]}" for r in rows[:-1])
    # Each turn could be the one that goes, if all after it changed roles; dropping the last is cheapest.
    assert (got.cost, got.audit) == (2, "K" * 20_000 + "D")
    assert got.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_no_turns_no_rows(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_signatures_share_their_suffixes():
    signatures = sorted(("".join(s) for n in range(5) for s in itertools.product("uaUx-", repeat=n)), key=lambda s: s[::-1])
    together = list(solve(iter(signatures)))
    assert together == [next(solve(iter([s]))) for s in signatures]

"""Remove long passages that have occurred before, in the same or another document.

Any two equal strings of ``LENGTH`` bytes have the same smallest hash among the short
strings inside them.  So each document is cut into stretches of neighbouring places that
share this hash, and only stretches with equal hashes are compared.  Of equal stretches only
the first is compared with others.  Different ones may overlap, and one in which the hash
occurs twice may repeat itself: these go into a common Burrows-Wheeler transform that finds
the long strings they share.  Stretches around a short string that is too common for one
transform are cut again around longer ones, until the text around it tells them apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from hashlib import sha256

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.llm.suffixes import repeats
from tavola.session import cut_lineage, free_shuffles

#: Bytes of a string that may not occur again.
LENGTH = 100
#: Bytes of the short strings that are hashed.
SHORT = 24
#: Most places in a stretch.
STRETCH = 127
#: Bytes of text hashed at a time, and in one transform.
TEXT_BYTES = 1 << 20
#: Columns of a cut text: ``at`` holds the first place and the number of places of a stretch.
CUT = "key long, salt long, content long, doc_id long, row long, at long, again boolean, sure boolean"
#: Most keys that are sent to all tasks; 8 bytes each.
BROADCAST_KEYS = 1_000_000


def _hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each place of ``data``, put together from those of 1, 2, 4, 8... bytes."""
    value, size = data.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 1
    whole, done = None, 0
    while True:
        factor = np.uint64(pow(0x100000001B3, size, 1 << 64))
        if length & size:
            whole = value if whole is None else whole[:len(value) - done] * factor + value[done:]
            done += size
        if done == length:
            break
        value = value[:-size] * factor + value[size:]
        size *= 2
    whole = whole ^ whole >> np.uint64(32)
    whole *= np.uint64(0xD6E8FEB86659FD93)
    return whole ^ whole >> np.uint64(29)


def _smallest(data: np.ndarray, short: int) -> tuple[np.ndarray, np.ndarray]:
    """For each place in ``data``, the smallest hash of the short strings in the long one there.

    Also the places where the long string starts with that short one and the next has it again.
    """
    value = _hashes(data, short)
    own, width, size = value, LENGTH - short + 1, 1
    while size < width:
        by = min(size, width - size)
        value = np.minimum(value[:-by], value[by:])
        size += by
    return value, np.flatnonzero((own[:len(value) - 1] == value[:-1]) & (value[:-1] == value[1:]))


def stretches(texts: list[bytes], short: int = SHORT) -> tuple[np.ndarray, ...]:
    """The stretches of some texts: text, first place, number of places, smallest hash, content hash, may repeat itself."""
    data = b"".join(texts)
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    ends = np.cumsum([len(t) for t in texts])
    smallest, twice = _smallest(np.frombuffer(data, np.uint8), short)
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    inside = text[:len(smallest)] == text[LENGTH - 1:]
    new = np.concatenate(([True], (np.diff(smallest) != 0) | (np.diff(text[:len(smallest)]) != 0)))
    first = np.flatnonzero(new)
    size = np.diff(np.concatenate((first, [len(smallest)])))
    if size.max() > STRETCH:  # text that repeats itself
        more = (size - 1) // STRETCH + 1
        part = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more)
        first, size = np.repeat(first, more) + part * STRETCH, np.minimum(np.repeat(size, more) - part * STRETCH, STRETCH)
    size = np.minimum(size, ends[text[first]] - LENGTH + 1 - first)
    first, size = first[inside[first]], size[inside[first]]
    digest = xxhash.xxh64_intdigest
    content = np.array([digest(data[a:b]) for a, b in zip(first.tolist(), (first + size + LENGTH - 1).tolist())], np.uint64)
    owner = text[first]
    # Where a long string comes again, the smallest hash starts one before the last place of the stretch.
    looped = np.searchsorted(twice, first + size - 1) > np.searchsorted(twice, first)
    return owner, first - (ends - [len(t) for t in texts])[owner], size, smallest[first].view(np.int64), content.view(np.int64), looped


def _cut(batches: Iterator[pd.DataFrame], short: int = SHORT, with_text: bool = False) -> Iterator[pd.DataFrame]:
    """Rows of ``stretches`` for texts that begin at ``start`` in their document.

    What repeats an earlier stretch of the same batch is marked at once.  Where a batch has
    different stretches for one key, all are sure to be compared.  So a single one is left to
    tell other batches, and the rest get a ``salt`` that spreads a common key over all tasks.
    """
    for batch in batches:
        found, held, rows, size = [], [], [], 0
        for at, text in enumerate(batch["text"]):
            held.append(text)
            rows.append(at)
            size += len(text)
            if size >= TEXT_BYTES or at == len(batch) - 1:
                owner, *others = stretches(held, short)
                found.append((np.array(rows)[owner], *others))
                held, rows, size = [], [], 0
        if not found:
            continue
        owner, start, places, key, content, looped = (np.concatenate(x) for x in zip(*found))
        order, row, begin = (batch[c].to_numpy()[owner] for c in ("doc_id", "row", "start"))
        at = begin + start
        by = np.lexsort((at, row, order, content, key))
        other_key, other_content = (np.diff(x[by], prepend=~x[by[:1]]) != 0 for x in (key, content))
        group = np.cumsum(other_key) - 1
        again, several, spread = (np.zeros(len(by), bool) for _ in range(3))
        again[by] = ~other_key & ~other_content
        several[by] = (np.bincount(group, other_key | other_content) > 1)[group]
        spread[by] = ~other_key
        cut = pd.DataFrame({
            # A key of its own spreads what is settled over all tasks.
            "key": np.where(again, (row * 31 + at) * -7046029254386353131, key), "salt": np.where(several & spread & ~again, content, 0),
            "content": content, "doc_id": order, "row": row, "at": at << 8 | places, "again": again, "sure": several | looped.astype(bool)})
        if with_text:
            texts = batch["text"].to_numpy()[owner]
            cut["text"] = [t[a:b] for t, a, b in zip(texts, start.tolist(), (start + places + LENGTH - 1).tolist())]
        yield cut


def _meet(cut: DataFrame) -> DataFrame:
    """The stretches that repeat an equal one (``copy``) and those to be compared with others of their key."""
    same_key, same_content = Window.partitionBy("key", "salt"), Window.partitionBy("key", "salt", "content")
    place = F.struct("doc_id", "row", "at")
    return (cut.withColumn("mixed", (F.min("content").over(same_key) != F.max("content").over(same_key)) | F.max("sure").over(same_key))
            .withColumn("copy", F.col("again") | (F.min(place).over(same_content) != place))
            .where("copy or mixed"))


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Long strings shared by stretches with the same key; rows come sorted by key."""
    held, size = None, 0
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        size += batch["text"].str.len().sum()
        if size >= TEXT_BYTES:
            last = held["key"] == held["key"].iloc[-1]
            if not last.all():
                yield _shared(held[~last])
                held = held[last]
                size = held["text"].str.len().sum()
    if held is not None and len(held):
        yield _shared(held)


def _shared(rows: pd.DataFrame) -> pd.DataFrame:
    """The places whose long string also starts earlier in one of ``rows``."""
    rows = rows.sort_values(["doc_id", "row", "start"])
    sizes = rows["text"].str.len().to_numpy()
    text = np.concatenate([np.frombuffer(t + b"\0", np.uint8) for t in rows["text"]]).astype(np.int64) + 1
    ends = np.cumsum(sizes + 1) - 1
    text[ends] = 0
    order, group = repeats(text, LENGTH)
    owner = np.repeat(np.arange(len(rows)), sizes + 1)[order]
    whole = order + LENGTH <= ends[owner]
    order, group, owner = order[whole], group[whole], owner[whole]
    place = rows["start"].to_numpy()[owner] + order - (ends - sizes)[owner]
    by = np.lexsort((place, rows["row"].to_numpy()[owner], rows["doc_id"].to_numpy()[owner], group))
    later = by[1:][np.diff(group[by]) == 0]
    return pd.DataFrame({"row": rows["row"].to_numpy()[owner[later]], "at": place[later] << 8 | 1})


def _remove(text: bytes, places: np.ndarray) -> tuple[int, int, str]:
    """Bytes and runs removed, and the hash of the rest; ``places`` hold first place and number."""
    if not len(places):
        return 0, 0, sha256(text).hexdigest()
    places = np.sort(places)
    starts, stops = places >> 8, np.maximum.accumulate((places >> 8) + (places & 255) + LENGTH - 1)
    new = np.flatnonzero(np.concatenate(([True], starts[1:] > stops[:-1])))
    starts, stops = starts[new], stops[np.concatenate((new[1:] - 1, [len(stops) - 1]))]
    rest = sha256()
    for a, b in zip([0, *stops.tolist()], [*starts.tolist(), len(text)]):
        rest.update(text[a:b])
    return int((stops - starts).sum()), len(starts), rest.hexdigest()


def repeated_passages(docs: DataFrame) -> DataFrame:
    """What is left of each text without the bytes of long strings that also start earlier.

    ``docs`` needs ``doc_id`` and ``text`` and must be read from files, so that its rows can
    be numbered again alike.  Earlier is a smaller id, or a smaller place in the same text.
    Texts are UTF-8 bytes, null is empty, and a match never goes from one text into the
    next.  Rows that repeat an id follow one another in the order of reading; null ids come
    last.  Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` and ``kept_sha256``.
    """
    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"))
    ordered = texts.withColumn("doc_id", F.coalesce("doc_id", F.lit((1 << 63) - 1)))
    met = _meet(ordered.withColumn("start", F.lit(0).cast("long")).mapInPandas(_cut, CUT))
    by_text = cut_lineage(met.groupBy("row").agg(
        F.collect_list(F.when(F.col("copy"), F.col("at"))).alias("copies"),
        F.collect_list(F.when(~F.col("copy"), F.struct("key", "at"))).alias("open")))
    free_shuffles(docs.sparkSession)

    start = F.shiftright("o.at", 8)
    pieces = (ordered.join(by_text.where(F.size("open") > 0).select("row", "open"), "row")
              .select("doc_id", "row", "text", F.explode("open").alias("o"))
              .select("doc_id", "row", "o.key", start.alias("start"),
                      F.substring("text", (start + 1).cast("int"), (F.col("o.at").bitwiseAND(F.lit(255)) + LENGTH - 1).cast("int")).alias("text")))
    pieces = cut_lineage(pieces)
    free_shuffles(docs.sparkSession)
    pieces, copies = _divide(pieces)
    found = pieces.repartition("key").sortWithinPartitions("key").mapInPandas(_compare, "row long, at long")
    if copies is not None:
        found = found.unionByName(copies)
    places = (found.groupBy("row").agg(F.collect_list("at").alias("found"))
              .join(by_text.select("row", "copies"), "row", "full").select("row", F.concat(F.coalesce("found", F.array()), F.coalesce("copies", F.array())).alias("places")))

    @F.pandas_udf("n_removed long, n_spans long, kept_sha256 string")
    def remove(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        rows = [_remove(t, np.array(() if p is None else p, np.int64)) for t, p in zip(texts, places)]
        return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept_sha256"])

    return (texts.join(places, "row", "left")
            .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), remove("text", "places").alias("r"))
            .select("doc_id", "n_bytes", "r.*"))


def _divide(pieces: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Stretches in groups that fit into one transform each, and places found to be copies on the way.

    A larger group is cut again around longer short strings.  Each step halves what a short string
    leaves open of a long one; the last takes the long string itself, of which one copy is left.
    """
    ready, copies, short = [], [], SHORT
    while short < LENGTH:
        large = cut_lineage(pieces.groupBy("key").agg(F.sum(F.octet_length("text")).alias("size")).where(F.col("size") > TEXT_BYTES).select("key"))
        n = large.count()
        if not n:
            break
        if n <= BROADCAST_KEYS:
            large = F.broadcast(large)
        ready.append(pieces.join(large, "key", "left_anti"))
        short += (LENGTH - short + 1) // 2
        met = cut_lineage(_meet(pieces.join(large, "key", "left_semi").select("doc_id", "row", "start", "text")
                                .mapInPandas(partial(_cut, short=short, with_text=True), f"{CUT}, text binary")))
        copies.append(met.where("copy").select("row", "at"))
        pieces = met.where("not copy").select("doc_id", "row", "key", F.shiftright("at", 8).alias("start"), "text")
    ready.append(pieces.select("key", "doc_id", "row", "start", "text"))
    return reduce(DataFrame.unionByName, ready), reduce(DataFrame.unionByName, copies) if copies else None


def passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document has occurred before, and what is left."""
    return repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))

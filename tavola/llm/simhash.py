"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints are placed on a grid by how many bits are set in each of their 16 segments.
The Manhattan distance of two such count vectors is never more than the number of
differing bits, so only fingerprints that can meet in a grid cell need a closer look.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.components import connected_components
from tavola.session import cut_lineage

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Seed of the shingle hash.
SEED = 42
#: Shingles whose bits are counted at a time, which bounds memory for very long texts.
SLICE = 1 << 16

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer; 0 without words."""
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    first, last = starts[: max(1, len(words) - shingle_words + 1)], (ends - 1)[min(shingle_words, len(words)) - 1:]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(first), SLICE):
        spans = zip(first[at:at + SLICE].tolist(), last[at:at + SLICE].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(first), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text)


def segment_counts(value: Column) -> Column:
    """Bits set in each of the 16 four-bit segments of a long, packed into a long."""
    fives, threes = F.lit(0x5555555555555555), F.lit(0x3333333333333333)
    odd, even = value.bitwiseAND(fives), F.shiftrightunsigned(value, 1).bitwiseAND(fives)
    pairs = odd.bitwiseXOR(even).bitwiseOR(F.shiftleft(odd.bitwiseAND(even), 1))  # a sum, which would overflow a signed long
    return pairs.bitwiseAND(threes) + F.shiftrightunsigned(pairs, 2).bitwiseAND(threes)


def _ball(value: Column, radius: int) -> Column:
    """All longs that differ from ``value`` in at most ``radius`` (0 to 2) bits."""
    def flip(x: Column) -> Column:
        return F.transform(F.array(*[F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)]), x.bitwiseXOR)

    if radius == 0:
        return F.array(value)
    if radius == 1:
        return F.concat(F.array(value), flip(value))
    return F.array_distinct(F.concat(flip(value), F.flatten(F.transform(flip(value), flip))))


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints ``fp`` within ``max_bits`` bits.

    Two fingerprints are that close exactly if some midpoint is within half the distance of
    both.  Each one is put into the grid cells of its possible midpoints.  Where two or more
    meet in a cell, their midpoints in that cell are compared bit by bit, and all that share
    one are linked to the smallest of them.  So the work grows with the number of
    fingerprints, not with the pairs in a dense group, and no link between groups is lost.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be from 0 to 4")
    near, far = max_bits // 2, (max_bits + 1) // 2
    midpoints = _ball(F.col("fp"), far)
    grid = prints.select("fp", F.explode(F.array_distinct(F.transform(midpoints, segment_counts))).alias("cell"))
    shared = grid.groupBy("cell").count().where("count > 1").select("cell")
    # Spark takes exploded rows to be as small as what they came from, so it would broadcast the grid.
    met = cut_lineage(grid.hint("merge").join(shared, "cell")
                      .select("fp", F.explode(F.filter(midpoints, lambda m: segment_counts(m) == F.col("cell"))).alias("mid")))
    hubs = (met.groupBy("mid").agg(F.min("fp").alias("b"), F.count("*").alias("n"),
                                   F.min(F.bit_count(F.col("fp").bitwiseXOR(F.col("mid")))).alias("nearest"))
            .where((F.col("n") > 1) & (F.col("nearest") <= near)))
    return met.join(hubs, "mid").where("fp <> b").select(F.col("fp").alias("a"), "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    input row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits), ``component_id`` (the
    smallest id in the group).  Texts without words, nulls included, have fingerprint 0 and
    are linked like any other.  A null id belongs to a group but never names it, unless the
    group has no other.
    """
    prints = cut_lineage(docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("fp")))
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = cut_lineage(connected_components(near_links(distinct.select("fp"), max_bits)))
    grouped = distinct.join(roots, distinct.fp == roots.node, "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    names = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(names, "root").select("fp", "component_id")
    return prints.join(named, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))

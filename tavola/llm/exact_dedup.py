"""Exact deduplication by naming blocks of text with integers.

Texts are cut into blocks of fixed size and every different block gets an integer name.
Adjacent names are then named in pairs, again and again, until each document has a single
name.  Two documents share a name only if all their blocks are the same bytes, so no hash
decides equality.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.session import cut_lineage

#: Bytes of a block.  Larger blocks mean fewer naming rounds for long texts.
BLOCK_BYTES = 32768
#: White space that doesn't tell two texts apart.
IGNORED = r"[\x20\x09-\x0D]+"


def exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group the documents whose texts are equal once white space is deleted.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    input row: ``doc_id``, ``keep_id`` (the document that stays: most code points, then
    smallest id), ``group_size``, ``kept``, ``text_sha256`` (of the text without white space).

    A null text counts as empty, and empty texts are equal.  Rows that repeat an id are told
    apart: exactly one row of a group is kept.  Null ids rank behind all others.
    """
    text = F.coalesce("text", F.lit(""))
    bare = docs.select("doc_id", F.length(text).alias("n_points"),
                       F.encode(F.regexp_replace(text, IGNORED, ""), "UTF-8").alias("bare"))
    blocks = F.transform(
        F.sequence(F.lit(0), F.greatest(F.ceil(F.octet_length("bare") / block_bytes), F.lit(1)).cast("int") - 1),
        lambda i: F.substring("bare", i * block_bytes + 1, F.lit(block_bytes)))
    contents = bare.select(F.explode(blocks).alias("block"))
    names, seed = _name_blocks(contents)
    rows = cut_lineage(bare.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_points", F.sha2("bare", 256).alias("text_sha256"),
        F.transform(blocks, lambda b: _digest(b, seed)).alias("digests")))
    parts = (rows.select("row", F.size("digests").alias("n"), F.posexplode("digests").alias("at", "digest"))
             .join(names, "digest").select("row", "n", "at", "name"))
    whole = rows.join(_name_documents(parts), "row")
    best = F.min(F.struct((-F.col("n_points")).alias("points"), F.col("doc_id").isNull().alias("anonymous"), "doc_id", "row"))
    groups = whole.groupBy("n_blocks", "name").agg(F.count("*").alias("group_size"), best.alias("best"))
    return (whole.join(groups, ["n_blocks", "name"])
            .select("doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
                    (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256"))


def _digest(block: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(seed), block).alias("a"), F.xxhash64(block, F.lit(seed)).alias("b"))


def _name_blocks(contents: DataFrame) -> tuple[DataFrame, int]:
    """An integer name for each different block, found again by a digest.

    The names come from the sorted contents themselves.  The digest only saves moving the
    contents a second time; if two different blocks share one, another seed is taken.
    """
    for seed in count():
        names = cut_lineage(contents.distinct().sortWithinPartitions("block")
                            .select(_digest(F.col("block"), seed).alias("digest"),
                                    F.monotonically_increasing_id().alias("name")))
        if names.groupBy("digest").count().where("count > 1").isEmpty():
            return names, seed


def _name_documents(parts: DataFrame) -> DataFrame:
    """Fold the names of each row's blocks (``row``, ``n``, ``at``, ``name``) into one."""
    parts = cut_lineage(parts.withColumn("n_blocks", F.col("n")))
    longest = parts.agg(F.max("n")).first()[0] or 1
    done = [parts.where("n = 1").select("row", "n_blocks", "name")]
    while longest > 1:
        pairs = (parts.where("n > 1")
                 .groupBy("row", "n_blocks", F.ceil(F.col("n") / 2).alias("n"), F.floor(F.col("at") / 2).alias("at"))
                 .agg(F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"),
                      F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right")))
        names = cut_lineage(pairs.select("left", "right").distinct().sortWithinPartitions("left", "right")
                            .withColumn("name", F.monotonically_increasing_id()))
        parts = cut_lineage(pairs.join(names, ["left", "right"]).select("row", "n_blocks", "n", "at", "name"))
        done.append(parts.where("n = 1").select("row", "n_blocks", "name"))
        longest = (longest + 1) // 2
    named = done[0]
    for more in done[1:]:
        named = named.unionByName(more)
    return named


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies of one another, and which one of each group stays."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))

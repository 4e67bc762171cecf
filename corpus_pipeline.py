"""From raw documents to a training mix: language, copies, near copies, benchmarks, weights.

Every stage takes the documents that the one before it kept and returns what it keeps.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm import decontaminate, exact_dedup, language, mixing, simhash
from tavola.session import checkpoint_dir, cut_lineage


def _told_apart(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column that differs in every row, and its name.

    That is the id itself where no two rows share one.  Rows with repeated or missing ids are
    told apart by their place as well, so each of them is judged on its own and none is lost.
    """
    key = "key"
    while key in docs.columns:
        key += "_"
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs.withColumn(key, F.col("doc_id")), key
    place = F.struct(F.col("doc_id").isNull().alias("anonymous"), "doc_id", F.monotonically_increasing_id().alias("row"))
    return cut_lineage(docs.withColumn(key, place)), key


def _kept(docs: DataFrame, decide: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` whose id is in what ``decide`` returns for their ids and texts."""
    docs, key = _told_apart(docs)
    kept = decide(docs.select(F.col(key).alias("doc_id"), "text")).select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs[key].eqNullSafe(kept.kept_id), "left_semi").drop(key)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told: those with letters in their text.

    They are kept as well where no labelled text is there to learn languages from.
    """
    model = language.train(docs.where(~language.held_out()))
    if not model.languages:
        return docs.where(language.has_letters(F.col("text")))
    return docs.where(language.identify(F.col("text"), model)["lang"] != language.UNKNOWN)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return _kept(docs, lambda texts: exact_dedup.exact_duplicates(texts).where("kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    return _kept(docs, lambda texts: simhash.near_duplicates(texts).where("doc_id <=> component_id"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't contaminated by benchmark passages."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return docs.where(~decontaminate.benchmark_overlap(F.col("text"), benchmark)["contaminated"])


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with words in the mix, and how many: ``taken`` over ``size`` is how often to repeat one."""
    docs, key = _told_apart(docs.drop("size", "taken"))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select(F.col("doc_id").alias("labelled"), "quality")
    ids = docs.select("doc_id", F.col(key).alias("id"))
    quality = ids.join(labels, ids.doc_id == labels.labelled).select(F.col("id").alias("doc_id"), "quality")
    parts = (mixing.mix(docs.select(F.col(key).alias("doc_id"), "source", "text"), quality).where("taken > 0")
             .select(F.col("doc_id").alias("mixed_id"), "size", "taken"))
    return docs.join(parts, docs[key].eqNullSafe(parts.mixed_id)).drop(parts.mixed_id).drop(key)


STAGES = [
    ("language", known_language),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmarks),
    ("mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each written to the shared folder and read again."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), f"{checkpoint_dir(spark)}/corpus-{uuid4()}"
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)

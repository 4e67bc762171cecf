"""Mix the sources of a corpus to target weights, by weighted sampling without replacement.

Each document draws an exponential key, divided by its quality weight.  The documents with
the smallest keys of a source are taken until its budget of words is used up.  A budget
larger than the source first takes the whole source as often as it fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.session import cut_lineage

#: Weights of the sources in order of their names, repeating.
SOURCE_WEIGHTS = (3, 1, 2)
#: Words of the mix for each word of the corpus.
TOTAL_SHARE = 1.5
#: How often a source may be taken at most.
MAX_EPOCHS = 2
#: Sampling weights of documents labelled good and bad; without a label the weight is 1.
GOOD, BAD = 2.0, 0.5
#: Documents of a source whose running total one task works out.
SLICE_ROWS = 2_500


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add ``target`` to ``sizes`` (``source``, ``source_size``), one row per source.

    Sources share the total by weight, but none gets more than its cap; what is above a cap
    is shared among the others again.  In order of cap by weight, the first source that
    stays within its cap when all before it are capped fixes the words a unit of weight gets.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weights = F.array(*[F.lit(float(w)) for w in SOURCE_WEIGHTS])
    ranked = (sizes.withColumn("weight", F.get(weights, (F.row_number().over(by_name) - 1) % len(SOURCE_WEIGHTS)))
              .withColumn("cap", F.col("source_size").cast("double") * MAX_EPOCHS))
    left = lambda column, total: total - F.coalesce(F.sum(column).over(before), F.lit(0.0))
    unit = (left("cap", F.sum("source_size").over(everything) * TOTAL_SHARE)
            / left("weight", F.sum("weight").over(everything)))
    return (ranked.withColumn("unit", unit)
            .withColumn("fits", F.col("unit") * F.col("weight") <= F.col("cap"))
            .withColumn("place", F.row_number().over(by_cap))
            .withColumn("unit", F.min(F.when(F.col("fits"), F.struct("place", "unit"))).over(everything)["unit"])
            .select("source", "source_size", F.coalesce(F.least("cap", F.col("unit") * F.col("weight")), "cap").alias("target"),
                    "n_docs"))


def mix(docs: DataFrame, quality: DataFrame | None = None, seed: int = 42) -> DataFrame:
    """How many words of each document go into the mix.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; ``quality`` has ``doc_id`` and
    ``quality`` (1 good, 0 bad).  Returns one row per input row: ``doc_id``, ``size``,
    ``source_size``, ``target``, ``taken``.  The document at which a budget ends is taken in
    part, so every source meets its target to the word.  Null sources form one source, null
    texts have no words, and the draw depends on ids and seed only, so reruns agree.
    """
    sized = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    if quality is not None:
        graded = quality.groupBy("doc_id").agg(F.max("quality").alias("quality"))
        sized = sized.join(graded, "doc_id", "left")
    else:
        sized = sized.withColumn("quality", F.lit(None).cast("int"))
    weight = F.when(F.col("quality") > 0, GOOD).when(F.col("quality") <= 0, BAD).otherwise(1.0)
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(1 << 52)) + 1) / (1 << 52)
    drawn = sized.select("doc_id", "source", "size", (-F.log(uniform) / weight).alias("key"))

    totals = source_targets(drawn.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs")))
    # A slice holds the keys between two limits, so whole slices add up before single documents do.
    slices = F.ceil(F.col("n_docs") / SLICE_ROWS)
    placed = (drawn.join(totals.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
              .withColumn("slice", F.floor((1 - F.exp(-F.col("key"))) * slices)))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("source", "slice").agg(F.sum("size").alias("n"))
              .select(F.col("source").alias("of"), F.col("slice").alias("part"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")))
    within = Window.partitionBy("source", "slice").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("start") + F.coalesce(F.sum("size").over(within), F.lit(0))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - epochs * F.col("source_size")).cast("long")
    return (placed.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("part")))
            .select("doc_id", "size", "source_size", "target",
                    (epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", rest - before))).cast("long").alias("taken")))


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """The words that each document gives to a mix of all sources."""
    return mix(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))

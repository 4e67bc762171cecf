"""Toxicity scores from averaged subword embeddings.

Character n-grams have vectors, which are averaged over a passage and go into a linear
softmax; vectors and softmax are trained together.  A misspelt or inflected insult shares
most n-grams with the known one.  A document scores as its worst passage, so a few insults
in a long text aren't averaged away.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.language import held_out

#: Labelled texts learned from per class, about; which ones follows from their ids.
SAMPLE_PER_CLASS = 1500
ORDERS = (3, 4, 5)
BUCKETS = 1 << 16
DIMENSIONS = 8
#: Characters of a passage.
PASSAGE = 128
EPOCHS = 6
BATCH = 64
RATE = 0.05


def subwords(text: str) -> np.ndarray:
    """Buckets of the n-grams that start at each character, by n-gram length; -1 across words."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    letter = (codes >= 97) & (codes <= 122) | (codes > 127)
    codes = np.where(letter, codes, np.uint32(32))
    gaps = np.concatenate(([0], np.cumsum(~letter, dtype=np.int32)))
    found = np.full((len(ORDERS), len(codes)), -1, np.int32)
    value, row = np.zeros(len(codes), np.uint32), 0
    for n in range(1, max(ORDERS) + 1):
        size = len(codes) - n + 1
        if size <= 0:
            break
        value = (value[:size] * np.uint32(0x01000193)) ^ codes[n - 1:]
        if n in ORDERS:
            inside = gaps[n - 1:n - 1 + size] == gaps[1:1 + size]  # a gap may only stand first or last
            found[row, :size] = np.where(inside, (value * np.uint32(0x9E3779B1)) >> np.uint32(16), -1)
            row += 1
    return found


def _passages(n: int) -> np.ndarray:
    """Where passages of a text of ``n`` characters start; half of each overlaps the next."""
    return np.arange(0, max(1, n - PASSAGE // 2), PASSAGE // 2)


def _means(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Means over passages, from sums and counts by character."""
    starts = _passages(len(counts))
    ends = np.minimum(starts + PASSAGE, len(counts))
    sums = np.concatenate((np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0)))
    total = np.concatenate(([0], np.cumsum(counts)))
    n = np.maximum(total[ends] - total[starts], 1)
    return (sums[ends] - sums[starts]) / n.reshape(-1, *[1] * (values.ndim - 1))


@dataclass(frozen=True)
class ToxicityModel:
    #: What each bucket adds to the log odds: its vector times the softmax weights.
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        found = subwords(text or "")
        values = np.where(found >= 0, self.weights[found], 0).sum(axis=0)
        odds = _means(values, (found >= 0).sum(axis=0)).max() + self.bias
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def fit(texts: list[str], labels: list[int], seed: int = 1) -> ToxicityModel:
    """Train vectors and softmax on the worst passage of each text, with Adagrad."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.3, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    softmax[:, 1] = rng.normal(0, 0.3, DIMENSIONS)
    steps = [np.full(x.shape, 1e-6, np.float32) for x in (vectors, softmax, bias)]
    found = [subwords(t) for t in texts]
    for _ in range(EPOCHS):
        for batch in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // BATCH)):
            delta, bags = softmax[:, 1] - softmax[:, 0], []
            weights = vectors @ delta
            for i in batch:
                per = np.where(found[i] >= 0, weights[found[i]], 0).sum(axis=0)
                start = _passages(found[i].shape[1])[_means(per, (found[i] >= 0).sum(axis=0)).argmax()]
                ids = found[i][:, start:start + PASSAGE].ravel()
                bags.append(ids[ids >= 0])
            sizes = np.maximum([len(b) for b in bags], 1)
            owner, ids = np.repeat(np.arange(len(bags)), [len(b) for b in bags]), np.concatenate(bags)
            mean = np.stack([np.bincount(owner, vectors[ids, d], len(bags)) for d in range(DIMENSIONS)], 1) / sizes[:, None]
            logits = mean @ softmax + bias
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(batch)), np.array(labels)[batch]] -= 1
            back = error @ softmax.T / sizes[:, None]
            slopes = (np.stack([np.bincount(ids, back[owner, d], BUCKETS) for d in range(DIMENSIONS)], 1),
                      mean.T @ error / len(batch), error.mean(axis=0))
            for x, slope, seen in zip((vectors, softmax, bias), slopes, steps):
                seen += slope ** 2
                x -= (RATE * 4 * slope / np.sqrt(seen)).astype(np.float32)
    return ToxicityModel((vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit a model on a bounded sample of the documents that ``labels`` (``doc_id``, ``toxic``) marks.

    Each class keeps all its rows up to ``per_class`` and a share of about that many beyond,
    chosen by a hash of the id.  So few rows are sent to where the texts are, and only their
    texts to the driver.  Unless both classes have texts, every score is 0.
    """
    marked = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r.toxic > 0: r["count"] for r in marked.groupBy((F.col("toxic") > 0).alias("toxic")).count().collect()}
    share = F.when(F.col("toxic") > 0, per_class / counts.get(True, 1)).otherwise(per_class / counts.get(False, 1))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    rows = docs.join(F.broadcast(marked.where(drawn < share)), "doc_id").where("text is not null").select("doc_id", "toxic", "text").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text))
    if len({r.toxic > 0 for r in rows}) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -30.0)
    return fit([r.text for r in rows], [int(r.toxic > 0) for r in rows])


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """How likely a text is toxic, from 0 to 1; null and empty texts score by the bias alone."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text)


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, by a model that never saw the held-out ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = train(docs, labels.where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))

"""Language identification with a string kernel.

Two texts are as similar as the share of character n-grams, of one to three characters,
that occur in both.  A ridge regression per language is fitted in the space spanned by the
similarities to a few landmark texts.  As the kernel is a product of presence vectors, the
fitted landmarks fold into one weight matrix, and a batch of texts is scored by one
matrix product.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled texts learned from per language, about; which ones follows from their ids.
SAMPLE_PER_LANGUAGE = 1000
LANDMARKS = 300
RIDGE = 0.1
#: Hash buckets for the n-grams of each length.
BUCKETS = 1 << 13
ORDERS = 3
#: Texts scored by one matrix product.
BATCH = 64
UNKNOWN = "und"

_PLAIN = np.array([c if chr(c).isalpha() else 32 for c in range(128)], np.uint32)


def _spelt(text: str | None) -> bool:
    """Whether a text has letters; number signs such as ``½`` are none."""
    return any(map(str.isalpha, text or ""))


def presence(text: str) -> np.ndarray:
    """Which n-gram buckets occur in a text; characters that are no letters count as spaces."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(codes < 128, _PLAIN[np.minimum(codes, 127)], codes)
    seen, value = np.zeros(ORDERS * BUCKETS, bool), np.zeros(len(codes), np.uint32)
    for n in range(ORDERS):
        value = (value[: len(codes) - n] * np.uint32(0x01000193)) ^ codes[n:]
        seen[n * BUCKETS + ((value * np.uint32(0x9E3779B1)) >> np.uint32(19))] = True
        value = value[:-1]
    return seen


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if _spelt(t)] if self.languages else []
        for at in range(0, len(known), BATCH):
            rows = known[at:at + BATCH]
            seen = np.stack([presence(texts.iloc[i]) for i in rows]).astype(np.float32)
            values = seen @ self.weights / np.sqrt(seen.sum(axis=1, keepdims=True))
            best = values.argmax(axis=1)
            names[rows] = np.array(self.languages, object)[best]
            scores[rows] = np.clip(values[np.arange(len(rows)), best], 0, 1)
        return pd.DataFrame({"lang": names, "score": scores})


def fit(texts: list[bytes], labels: list[str]) -> LanguageModel:
    """One-versus-rest kernel ridge regression through landmarks; ``texts`` are packed presence bits."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((ORDERS * BUCKETS, 0), np.float32))

    def unit(rows: list[bytes]) -> np.ndarray:
        seen = np.unpackbits(np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), -1), axis=1).astype(np.float32)
        return seen / np.sqrt(seen.sum(axis=1, keepdims=True))

    landmarks = unit(texts[:LANDMARKS])
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    kept = values > 1e-6
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    mapped = np.concatenate([unit(texts[i:i + BATCH]) @ landmarks.T for i in range(0, len(texts), BATCH)]) @ whiten
    wanted = np.array(labels)[:, None] == np.array(languages)
    ridge = np.linalg.solve(mapped.T @ mapped + RIDGE * np.eye(mapped.shape[1]), mapped.T @ wanted)
    return LanguageModel(languages, (landmarks.T @ (whiten @ ridge)).astype(np.float32))


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on ``text`` and ``lang`` of a bounded sample of ``labelled`` rows.

    Every language keeps all its rows up to ``per_language`` and a share of about that many
    beyond, chosen by a hash of ``doc_id``.  Only presence bits of 3 kB a text reach the driver.
    Rows without label or text teach nothing; without any labelled row all is unknown.
    """
    usable = labelled.where("lang is not null and text is not null")
    share = F.lit(0.0)
    for lang, n in usable.groupBy("lang").count().collect():
        share = F.when(F.col("lang") == lang, per_language / n).otherwise(share)
    drawn = F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(1 << 30)) / (1 << 30)

    @F.pandas_udf("binary")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series([np.packbits(presence(t)).tobytes() for t in texts])

    rows = usable.where(drawn < share).select("lang", bits("text").alias("bits")).collect()
    rows.sort(key=lambda r: zlib.crc32(r.bits))  # landmarks come first, so they must be of all languages
    return fit([bytes(r.bits) for r in rows], [r.lang for r in rows])


def identify(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1); ``und`` for null and for texts without letters."""
    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return model.predict(texts)

    return predict(text)


def has_letters(text: Column) -> Column:
    """Whether a text has letters, so that it is in some language; false for null."""
    @F.pandas_udf("boolean")
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([_spelt(t) for t in texts], dtype=bool)

    return search(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, by a model that never saw the held-out ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(docs.where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), identify(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))

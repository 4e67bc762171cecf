"""Count the tokens of texts without tokenizing every word again.

In a vocabulary without pieces that run from the end of one word into the next, words can
be tokenized one by one.  Words that are a single token by themselves are found before the
texts are read, and count one wherever they stand.  Only the other words are merged.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

MODEL = "piece_bpe_32k.model"
#: Longest text, in tokens, that a training sequence holds.
LIMIT = 4096
#: Words whose counts a task remembers.
REMEMBERED = 300_000
#: The vocabulary's sign for a space.
MARK = "▁"

#: Spaces stand before the word that they belong to.
_WORD = re.compile(" *[^ ]+| +")


def whole_words(model: bytes) -> list[str]:
    """Words that the tokenizer encodes as one token when they follow a space.

    Raises ``ValueError`` for a tokenizer whose words can't be counted one by one.
    """
    tokenizer = SentencePieceProcessor(model_proto=model)
    pieces = [tokenizer.id_to_piece(i) for i in range(tokenizer.get_piece_size())]
    if any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces) or len(tokenizer.encode("a  b ")) < 4:
        raise ValueError("this tokenizer merges over spaces, or drops some")
    words = [p[1:] for p in pieces if p.startswith(MARK) and len(p) > 1 and p[1] != MARK]
    return [w for w, ids in zip(words, tokenizer.encode(words, num_threads=1)) if len(ids) == 1]


class TokenCounter:
    def __init__(self, model: bytes, whole: list[str]):
        self.tokenizer = SentencePieceProcessor(model_proto=model)
        self.whole = dict.fromkeys(whole, 1) | {"": 1}  # a space that no word follows
        self.counts = dict(self.whole)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        text = text.replace(MARK, " ")
        if text[0] == " " or text[-1] == " " or "  " in text:
            words = [w[1:] for w in _WORD.findall(" " + text)]
        else:
            words = text.split(" ")
        if new := [w for w in set(words) if w not in self.counts]:
            if len(self.counts) > REMEMBERED:
                self.counts = dict(self.whole)
                new = [w for w in set(words) if w not in self.counts]
            self.counts.update(zip(new, map(len, self.tokenizer.encode(new, num_threads=1))))
        return sum(map(self.counts.__getitem__, words))


def token_count(text: Column, model: bytes) -> Column:
    """Tokens of a text by the sentencepiece ``model``, without begin and end; null has none."""
    whole = whole_words(model)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(model, whole)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(text)


def read_model(folder: str | None = None, name: str = MODEL) -> bytes:
    """A tokenizer file on the driver, by default from the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a training sequence."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        token_count(F.col("text"), read_model()).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > LIMIT))

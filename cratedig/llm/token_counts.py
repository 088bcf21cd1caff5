"""Token counts of whole texts, from counts of their distinct pre-tokens.

The vocabulary has no piece in which a word goes on after a space, so a text's tokens are those
of its pre-tokens: runs of spaces with the characters that follow them. A task counts the pieces
of each distinct pre-token once, joins these counts to the frequencies of the pre-tokens in each
document, and sums. No ids of whole texts are made, and no rows are shuffled: a table of all
distinct pre-tokens would be joined to nearly as many rows as the corpus has words.

A worker keeps the counts of a fixed number of pre-tokens for later batches. A null text counts
as an empty one, which has no tokens.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODEL = "piece_bpe_32k.model"
REMEMBERED = 400_000


class PieceCounts:
    """Numbers of pieces by pre-token."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pretokens = re.compile("[ ▁]+[^ ▁]*")
        self.known = {" ": 1, "▁": 1}

    def learn(self, pretokens: set[str]) -> None:
        """Count the pieces of pre-tokens not met before, in one call of the library.

        The library puts a space before each string it is given; it takes the place of the first one.
        """
        if len(self.known) > REMEMBERED:
            self.known = {" ": 1, "▁": 1}
        new = [x for x in pretokens if x not in self.known]
        self.known.update(zip(new, map(len, self.model.encode([x[1:] for x in new], num_threads=1)), strict=True))

    def count(self, texts: list[str | None]) -> list[int]:
        """Number of tokens of each text."""
        frequencies = [Counter(self.pretokens.findall(" " + text)) if text else {} for text in texts]
        self.learn(set().union(*frequencies))
        return [sum(n * self.known[x] for x, n in each.items()) for each in frequencies]


@lru_cache(maxsize=2)
def counts_of(model: bytes) -> PieceCounts:
    """The counts of a model; a worker keeps them for its later tasks."""
    return PieceCounts(model)


def model_path(folder: str | None = None) -> str:
    """The model in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


def count_tokens(docs: DataFrame, path: str | None = None, limit: int = 4096, at_once: int = 256) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) of each document."""
    with open(path or model_path(), "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def counted(batches):
        counts = counts_of(model.value)
        for batch in batches:
            texts, tokens = batch.column(2), []
            for start in range(0, len(texts), at_once):
                tokens += counts.count(texts.slice(start, at_once).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(tokens, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    rows = docs.select(F.col("doc_id").cast("bigint"), n_bytes.alias("n_bytes"), "text")
    return rows.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)

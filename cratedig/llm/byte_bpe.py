"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is split into pre-tokens. One that is a vocabulary entry as a whole is found with a
single probe of a minimal perfect hash, which has exactly one slot for each entry. Any other
is merged: its bytes form a linked list, and a heap yields the pair of neighbours of lowest
rank, the leftmost first, until no neighbours form an entry.

Texts are handled where they lie, with no shuffle. A worker remembers the ids of pre-tokens it
has met, up to a fixed number, and takes a very long text in stretches that end where a
pre-token ends, so memory does not grow with a text's number of tokens. A null text has no
tokens, like an empty one.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The pre-tokens of the vocabulary, as its authors published the pattern.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_multi_50k.tiktoken"
REMEMBERED = 800_000
STRETCH = 1 << 18


class PerfectHash:
    """A minimal perfect hash from byte strings to their ranks.

    The words of a bucket share one shift that moves all of them to free slots. Buckets are
    placed from the largest to the smallest; a bucket of one word names its slot directly.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.size, self.buckets = len(ranks), len(ranks) // 2 + 1
        self.shifts = [0] * self.buckets
        self.words: list[bytes | None] = [None] * self.size
        self.ranks = [0] * self.size
        buckets: list[list[tuple[int, int, bytes]]] = [[] for _ in self.shifts]
        for word in ranks:
            bucket, start, step = self._hashes(word)
            buckets[bucket].append((start, step, word))
        free = self.size
        for i in sorted(range(self.buckets), key=lambda i: -len(buckets[i])):
            if len(buckets[i]) > 1:
                shift = 1
                while True:
                    slots = [(start + shift * step) % self.size for start, step, _ in buckets[i]]
                    if len({*slots}) == len(slots) and all(self.words[s] is None for s in slots):
                        break
                    shift += 1
                self.shifts[i] = shift
            elif buckets[i]:
                free -= 1
                while self.words[free] is not None:
                    free -= 1
                slots, self.shifts[i] = [free], ~free
            else:
                continue
            for slot, (_, _, word) in zip(slots, buckets[i], strict=True):
                self.words[slot], self.ranks[slot] = word, ranks[word]

    def _hashes(self, word: bytes) -> tuple[int, int, int]:
        h = xxhash.xxh3_128_intdigest(word)
        return (h & 0xFFFFFFFF) % self.buckets, h >> 32 & 0xFFFFFFFF, h >> 64 | 1

    def get(self, word: bytes) -> int | None:
        """The rank of ``word``, or None when it is no entry."""
        bucket, start, step = self._hashes(word)
        shift = self.shifts[bucket]
        slot = ~shift if shift < 0 else (start + shift * step) % self.size
        return self.ranks[slot] if self.words[slot] == word else None


class ByteBpe(dict):
    """Encoder and decoder; as a dict it holds the ids of the pre-tokens met lately."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.lookup, self.ranks = PerfectHash(ranks), ranks
        self.single = [ranks[bytes([i])] for i in range(256)]
        self.bytes = {rank: word for word, rank in ranks.items()}
        self.pieces = regex.compile(PATTERN)
        self.boundary = regex.compile(r"(?<=\S) ")

    def __missing__(self, piece: str) -> list[int]:
        if len(self) >= REMEMBERED:
            self.clear()
        raw = piece.encode()
        rank = self.lookup.get(raw)
        ids = self.merged(raw) if rank is None else [rank]
        if len(raw) < 100:
            self[piece] = ids
        return ids

    def merged(self, raw: bytes) -> list[int]:
        """Ids of a pre-token that is no entry itself, by merging its bytes."""
        get, size = self.ranks.get, len(raw)
        after, before = [*range(1, size + 1)], [*range(-1, size - 1)]
        ends, ids = [*range(1, size + 1)], [*map(self.single.__getitem__, raw)]
        heap = [(rank, i, i + 2) for i in range(size - 1) if (rank := get(raw[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, end = heapq.heappop(heap)
            j = after[i] if ids[i] is not None else size
            if j >= size or ends[j] != end:
                continue  # one of the two has been merged with another since
            ids[i], ids[j], ends[i], after[i] = rank, None, end, after[j]
            if after[i] < size:
                before[after[i]] = i
                if (rank := get(raw[i : ends[after[i]]])) is not None:
                    heapq.heappush(heap, (rank, i, ends[after[i]]))
            if (k := before[i]) >= 0 and (rank := get(raw[k:end])) is not None:
                heapq.heappush(heap, (rank, k, end))
        return [x for x in ids if x is not None]

    def stretches(self, text: str) -> Iterator[str]:
        """The text in parts of at least ``STRETCH`` characters that end between pre-tokens."""
        start = 0
        while start < len(text):
            cut = self.boundary.search(text, start + STRETCH) if len(text) - start > STRETCH else None
            end = cut.start() if cut else len(text)
            yield text[start:end]
            start = end

    def encode(self, text: str | None) -> Iterator[list[int]]:
        """Ids of a text, a list for each stretch."""
        for part in self.stretches(text or ""):
            yield [*chain.from_iterable(map(self.__getitem__, self.pieces.findall(part)))]

    def decode(self, ids) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.bytes.__getitem__, ids))


def ranks_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS)


def read_ranks(path: str) -> bytes:
    """The rank file as it is: a word in base64 and its rank on each line."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def codec(ranks: bytes) -> ByteBpe:
    """The codec of a rank file; a worker builds it once and keeps it for its later tasks."""
    return ByteBpe({base64.b64decode(word): int(rank) for word, rank in map(bytes.split, ranks.splitlines())})


def encode_documents(docs: DataFrame, path: str | None = None, at_once: int = 64) -> DataFrame:
    """The documents with their token ids in column ``ids`` instead of the text; all other columns stay.

    A column that is already called ``ids`` becomes ``ids_before``. Few documents are held at a time.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(path or ranks_path()))
    at = docs.columns.index("text")
    places = docs.toDF(*[f"_{i}" for i in range(len(docs.columns))])  # names may clash, places don't
    schema = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())) if i == at else field for i, field in enumerate(places.schema)])

    def encoded(batches):
        bpe = codec(ranks.value)
        for batch in batches:
            for start in range(0, len(batch), at_once):
                part = batch.slice(start, at_once)
                ids = [np.fromiter(chain.from_iterable(bpe.encode(text.as_py())), np.int32) for text in part.column(at)]
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), np.concatenate(ids))
                yield pa.RecordBatch.from_arrays([lists if i == at else column for i, column in enumerate(part.columns)], names=schema.names)

    names = ["ids" if i == at else "ids_before" if name == "ids" else name for i, name in enumerate(docs.columns)]
    return places.mapInArrow(encoded, schema).toDF(*names)


def decode_documents(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """The reverse of ``encode_documents``; a null text comes back empty."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(path or ranks_path()))

    @F.pandas_udf("string")
    def text(ids):
        bpe = codec(ranks.value)
        return ids.map(lambda x: bpe.decode(x).decode())

    return encoded.withColumn("ids", text("ids")).withColumnRenamed("ids", "text")


def round_trip_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Encode and decode each document, and return digests of both results.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas), decoded_sha256
    (of the decoded bytes). A long text is digested stretch by stretch.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(path or ranks_path()))

    def digests(batches):
        bpe = codec(ranks.value)
        names = {i: str(i) for i in bpe.bytes}
        for batch in batches:
            rows = []
            for text in batch.column(1):
                count, of_ids, of_bytes = 0, sha256(), sha256()
                for ids in bpe.encode(text.as_py()):
                    of_ids.update(("," * bool(count) + ",".join(map(names.__getitem__, ids))).encode())
                    of_bytes.update(bpe.decode(ids))
                    count += len(ids)
                rows.append((count, of_ids.hexdigest(), of_bytes.hexdigest()))
            n, a, b = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(a, pa.string()), pa.array(b, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    doc_id = docs.select(F.col("doc_id").cast("bigint"), "text")
    return doc_id.mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")

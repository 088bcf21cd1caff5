"""Token ids of a corpus in a grammar-compressed store with random access.

Documents are tokenised in ascending doc_id order and written in blocks. A block is compressed by
Re-Pair: frequent pairs of neighbouring ids are replaced by new symbols, again and again, each
symbol with a rule that names its two parts. The rules and the number of ids that each of them
stands for are stored too, so any range of ids is decoded from the symbols that cover it.

The store is a Parquet table, one row a block, written by Spark: a lost task is repeated, and any
storage that Spark writes to will do. Columns: shard and block (order), doc_ids and lengths of the
documents, left and right parts of the rules, spans (ids of each rule) and symbols, all as
little-endian integers. Memory is bounded by a block, that is ``BLOCK`` ids or one longer document.

A null text counts as an empty one; each document ends with id ``END``. Equal ids are in the order
of their texts, and null ids come first.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cratedig.session import scratch_path

TOKENIZER = "word_bpe_49k.json"
END = 1
BLOCK = 1 << 20
#: A pair must occur ``LEAST`` times; new symbols of a pass over a block at most.
LEAST, RULES = 12, 1 << 15
BASE = 1 << 17  # the first new symbol
REMEMBERED = 900_000
STORE = "shard int, block int, doc_ids array<long>, lengths array<long>, left binary, right binary, spans binary, symbols binary"


class WordIds(dict):
    """Ids of texts by the tokenizers library, which is asked once for each word it has to split.

    The vocabulary works on lower-case words, signs and single digits, none of which reach over
    white space. As a dict this holds the ids of what stands between white space in the texts met
    lately, and of its words, as bytes.
    """

    WORDS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
    #: Special strings, and characters whose lower case or white space the library sees otherwise than Python.
    WHOLE = ("<|startoftext|>", "<|endoftext|>", *"\x1c\x1d\x1e\x1fİΣ")

    def __init__(self, tokenizer: bytes):
        super().__init__()
        self.library = Tokenizer.from_buffer(tokenizer)
        self.library.model._resize_cache(0)  # no word is asked for twice
        vocabulary = self.library.get_vocab(with_added_tokens=True)
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for word, i in vocabulary.items() if word.endswith("</w>")]] = True

    def ask(self, text: str) -> np.ndarray:
        return np.array(self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def learn(self, words: list[str]) -> None:
        """Ids of new words: all in one call, cut after each word's last piece."""
        ids = self.ask(" ".join(words))
        cuts = np.flatnonzero(self.ends[ids]) + 1
        if len(cuts) != len(words):  # some are more than one word to the library
            self.update((word, self.ask(word).tobytes()) for word in words)
            return
        data, start = ids.tobytes(), 0
        for word, end in zip(words, (4 * cuts).tolist(), strict=True):
            self[word] = data[start:end]
            start = end

    def learn_chunks(self, chunks: set[str]) -> None:
        """Ids of what stands between white space, from those of its words."""
        whole = {chunk for chunk in chunks if chunk.isalpha()}
        split = {chunk: self.WORDS.findall(chunk) for chunk in chunks - whole}
        if new := [word for word in whole.union(*split.values()) if word not in self]:
            self.learn(new)
        self.update([(chunk, b"".join(map(self.__getitem__, words))) for chunk, words in split.items()])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, with the end id. What stands between white space is looked up once for all texts."""
        if len(self) > REMEMBERED:
            self.clear()
        whole = [any(map(text.__contains__, self.WHOLE)) for text in texts]
        lists = pc.utf8_split_whitespace(pa.array(["" if w else unicodedata.normalize("NFC", text).lower() for text, w in zip(texts, whole, strict=True)], pa.string()))
        chunks = lists.flatten().dictionary_encode()
        distinct = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
        found = [*map(self.get, distinct)]
        if new := [i for i, ids in enumerate(found) if ids is None]:
            self.learn_chunks({distinct[i] for i in new})
            for i in new:
                found[i] = self[distinct[i]]
        found = pa.array(found, pa.large_binary()).take(chunks.indices)
        ends = np.frombuffer(found.buffers()[1], np.int64)[lists.offsets.to_numpy()] // 4
        parts = np.split(np.frombuffer(found.buffers()[2] or b"", np.uint32), ends[1:-1])
        return [np.append(self.ask(text) if w else ids, np.uint32(END)) for text, w, ids in zip(texts, whole, parts, strict=True)]


@lru_cache(maxsize=2)
def word_ids(tokenizer: bytes) -> WordIds:
    """The ids of a tokenizer file; a worker keeps them for its later tasks."""
    return WordIds(tokenizer)


def compress(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Left parts, right parts and spans of the rules, and the symbols that stand for ``ids``."""
    seq, left, right, spans = ids.astype(np.int64), [], [], np.empty(0, np.int64)
    size = lambda s: np.where(s < BASE, 1, spans[np.maximum(s - BASE, 0)]) if len(spans) else np.ones(len(s), np.int64)
    slot = lambda p: ((p.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)
    at = np.arange(len(seq) - 1)
    while True:  # until no pair is frequent
        pairs = seq[at] << 32 | seq[at + 1]
        slots = slot(pairs)
        enough = np.bincount(slots, minlength=1 << 20)[slots] >= LEAST  # the others are too rare for sure
        at, pairs, slots = at[enough], pairs[enough], slots[enough]
        found, counts = np.unique(pairs, return_counts=True)
        best = np.argsort(-counts, kind="stable")[:RULES]
        best = best[counts[best] >= LEAST]
        if not len(best):
            break
        best = best[np.sort(np.unique(slot(found[best]), return_index=True)[1])]  # of pairs with one slot, the others wait
        chosen, number = found[best], np.zeros(1 << 20, np.int32)
        number[slot(chosen)] = np.arange(1, len(best) + 1)
        place = number[slots]
        possible = place > 0
        where, place = at[possible], place[possible] - 1
        same = chosen[place] == pairs[possible]
        where, new = where[same], BASE + len(spans) + place[same]
        first = np.r_[True, where[1:] != where[:-1] + 1]  # of pairs that overlap, every other one is replaced
        taken = (where - where[first][np.cumsum(first) - 1]) % 2 == 0
        where, new = where[taken], new[taken]
        lefts, rights = chosen >> 32, chosen & 0xFFFFFFFF
        left.append(lefts)
        right.append(rights)
        spans = np.r_[spans, size(lefts) + size(rights)]
        seq[where] = new
        stays, again = np.ones(len(seq), bool), np.zeros(len(seq), bool)
        stays[where + 1] = False
        # A rare pair stays rare, so only pairs with a new symbol and those that were frequent are counted again.
        again[at] = again[where] = again[np.maximum(where - 1, 0)] = True
        seq, at = seq[stays], np.flatnonzero(again[stays])
        at = at[at < len(seq) - 1]
    return np.concatenate([*left, []]).astype(np.int32), np.concatenate([*right, []]).astype(np.int32), spans.astype(np.int32), seq.astype(np.int32)


def expand(left: np.ndarray, right: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The ids that symbols stand for: each distinct symbol is expanded once, one level of rules after the other."""
    if not len(symbols):
        return symbols
    place = np.zeros(int(symbols.max()) + 1, np.int32)
    place[symbols] = 1
    ids = np.flatnonzero(place).astype(symbols.dtype)
    place[ids] = of = np.arange(len(ids), dtype=np.int32)
    while (rule := ids >= BASE).any():
        parts, which = 1 + rule, ids[rule] - BASE
        at = (np.cumsum(parts) - parts)[rule]
        ids, of = np.repeat(ids, parts), np.repeat(of, parts)
        ids[at], ids[at + 1] = left[which], right[which]
    ends = np.r_[0, np.cumsum(np.bincount(of))] * ids.itemsize
    whole = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(ids)])
    return np.frombuffer(whole.take(pa.array(place[symbols])).buffers()[2], ids.dtype)


def decode_range(block: dict, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block, from the symbols that cover them."""
    left, right, spans, symbols = (np.frombuffer(block[c], np.int32) for c in ("left", "right", "spans", "symbols"))
    sizes = np.ones(len(symbols), np.int64)
    sizes[symbols >= BASE] = spans[symbols[symbols >= BASE] - BASE]
    ends = np.cumsum(sizes)
    a, b = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop)
    before = int(ends[a - 1]) if a else 0
    return expand(left, right, symbols[a : b + 1])[start - before : stop - before]


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def write_store(docs: DataFrame, out: str, path: str | None = None, at_once: int = 2048) -> None:
    """Tokenise the documents and write their ids to a new store at ``out``."""
    with open(path or tokenizer_path(), "rb") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def blocks(batches):
        words, shard, number = word_ids(tokenizer.value), TaskContext.get().partitionId(), 0
        doc_ids, held, size = [], [], 0

        def block() -> pa.RecordBatch:
            arrays = [x.tobytes() for x in compress(np.concatenate(held))]
            values = [shard, number, doc_ids, [len(x) for x in held], *arrays]
            types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.binary()] * 4]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], names=[x.split()[0] for x in STORE.split(", ")])

        for batch in batches:
            for start in range(0, len(batch), at_once):
                part = batch.slice(start, at_once)
                for doc_id, ids in zip(part.column(0).to_pylist(), words.encode(part.column(1).to_pylist()), strict=True):
                    doc_ids.append(doc_id)
                    held.append(ids)
                    size += len(ids)
                    if size >= BLOCK:
                        yield block()
                        doc_ids, held, size, number = [], [], 0, number + 1
        if held:
            yield block()

    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(blocks, STORE).write.parquet(out)


def read_documents(store: DataFrame) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32 of each stored document."""

    def decoded(batches):
        for batch in batches:
            for block in batch.to_pylist():
                left, right, symbols = (np.frombuffer(block[c], np.int32) for c in ("left", "right", "symbols"))
                ids = expand(left, right, symbols).astype("<u4")
                ends = np.cumsum(block["lengths"])
                sums = [zlib.crc32(ids[end - n : end]) for n, end in zip(block["lengths"], ends.tolist(), strict=True)]
                n = len(ends)
                columns = [[block["shard"]] * n, [block["block"]] * n, block["doc_ids"], ends - block["lengths"], block["lengths"], sums]
                types = [pa.int32(), pa.int32(), *[pa.int64()] * 4]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    names = ["shard", "block", "doc_id", "within", "n_tokens", "ids_crc32"]
    total = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda done, n: done + n)
    before = W.orderBy("shard", "block").rowsBetween(W.unboundedPreceding, -1)  # one row for each block
    starts = store.select("shard", "block", total.alias("n")).select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    rows = store.mapInArrow(decoded, "shard int, block int, doc_id long, within long, n_tokens long, ids_crc32 long")
    return rows.join(starts, ["shard", "block"]).select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def stored_and_read(docs: DataFrame) -> DataFrame:
    """Write a store of the documents in the shared folder and read it back."""
    out = scratch_path(docs.sparkSession, "token-store")
    write_store(docs, out)
    return read_documents(docs.sparkSession.read.parquet(out))

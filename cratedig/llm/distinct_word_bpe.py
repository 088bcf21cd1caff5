"""BPE encoding and decoding through a table of the corpus's distinct words.

No token reaches over the border of two words, so a word has the same ids wherever it stands:

1. Documents are split into words. Each chunk of documents is stored as its distinct words and, for
   every word of a text, its number among them. Common words have low numbers, which pack well.
2. A hash deals the distinct words into ``PARTS`` parts. The lists that all chunks have for a part are
   brought together, and each distinct word is encoded once.
3. The ids go back to the chunks, in the order of their lists, and a text's ids are picked by its
   words' numbers.

Decoding joins ids to a table of the vocabulary's pieces, which has a row for each id and so fits
into every task.

What is shuffled are packed lists: each distinct word of a chunk, and its ids. The numbers of all words stay where they are stored.
A very common word is there once a chunk. Memory grows with a chunk of ``WORDS`` words or one longer
document, and with the lists of one part. A null text counts as an empty one and has no ids. Special strings within a text get their
special ids, as is the library's default. Rows with equal or null doc_id are kept apart; other
columns are not looked at.
"""

from __future__ import annotations

import os
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cratedig.session import written_by_key

TOKENIZER = "byte_bpe_50k.json"
#: The words of a byte-level vocabulary, as its authors published the pattern.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A chunk ends with the document that brings it to so many words.
WORDS = 1 << 22
PARTS = 512
STRETCH = 1 << 20  # characters of a text that are split at once


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, the other bytes follow in order from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [i for i in range(256) if i not in visible]
    return {chr(i): i for i in visible} | {chr(256 + k): i for k, i in enumerate(hidden)}


class Words:
    """The words of texts and their ids, exactly as the tokenizers library has them."""

    def __init__(self, tokenizer: bytes):
        self.library = Tokenizer.from_buffer(tokenizer)
        self.special = {token.content: i for i, token in self.library.get_added_tokens_decoder().items()}
        self.around = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.words, self.border = regex.compile(PATTERN), regex.compile(r"(?<=\S) ")
        # Characters that the pattern takes for letters or digits, but that are too new for the library.
        every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
        self.newer = {c for c in regex.findall(r"[\p{L}\p{N}]", every) if unicodedata.category(c) == "Cn"}

    def split(self, text: str) -> Iterator[str]:
        """The words of a text; a special string is a word of its own."""
        return chain.from_iterable(self.lists(text))

    def lists(self, text: str) -> Iterator[list[str]]:
        """The words of one stretch of the text after another, each ending where a word ends."""
        for part in self.around.split(text) if self.around else [text]:
            if part in self.special:
                yield [part]
                continue
            start = 0
            while start < len(part):
                cut = self.border.search(part, start + STRETCH) if len(part) - start > STRETCH else None
                end = cut.start() if cut else len(part)
                yield self.plain(part[start:end])
                start = end

    def plain(self, text: str) -> list[str]:
        """The words of a text without special strings."""
        if text.isascii() or self.newer.isdisjoint(text):
            return self.words.findall(text)
        return [text[start:end] for _, (start, end) in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each word has."""
        found = self.library.encode(words, is_pretokenized=True, add_special_tokens=False)
        return np.array(found.ids, np.uint32), np.bincount(np.array(found.word_ids, np.int64), minlength=len(words))


@lru_cache(maxsize=2)
def words_of(tokenizer: bytes) -> Words:
    """The splitter and encoder of a tokenizer file; a worker keeps it for its later tasks."""
    return Words(tokenizer)


def tokenizer_file(path: str | None = None) -> bytes:
    """The tokenizer at ``path``, by default the one in the folder that TOKENIZER_DIR names, without truncation and padding."""
    library = Tokenizer.from_file(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    library.no_truncation()
    library.no_padding()
    return library.to_str().encode()


def packed(data: bytes) -> bytes:
    """Compressed bytes, with their length in front."""
    return len(data).to_bytes(8, "little") + pa.Codec("zstd", 6).compress(data, asbytes=True)


def unpacked(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def packed_numbers(values: np.ndarray) -> bytes:
    """Numbers below 2^32: all their low bytes, then the next ones, so that small numbers take little room."""
    return packed(values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def unpacked_numbers(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(unpacked(data), np.uint8).reshape(4, -1).T).view("<u4").ravel()


def picked(flat: np.ndarray, sizes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists at ``places`` of those that lie in ``flat`` one after the other, and where each of them ends."""
    taken = sizes[places]
    ends = np.cumsum(taken)
    return flat[np.repeat((np.cumsum(sizes) - sizes)[places] - ends + taken, taken) + np.arange(taken.sum())], ends


def numbered_words(docs: DataFrame, tokenizer: bytes) -> DataFrame:
    """Chunks of documents: their distinct words by part, the part of each word, and each text as numbers of words.

    The words of a part are in the order of their numbers, with the byte 0xFF, which no text has, between them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    lists = pa.list_(pa.struct({"part": pa.int32(), "words": pa.binary()}))
    types = {"chunk": pa.int64(), "lists": lists, "doc_ids": pa.list_(pa.int64()), "sizes": pa.list_(pa.int64()), "parts": pa.binary(), "numbers": pa.binary()}

    def chunks(batches):
        split, chunk = words_of(shared.value).split, TaskContext.get().partitionId() << 32
        number, doc_ids, texts, size = defaultdict(count().__next__), [], [], 0

        def row() -> pa.RecordBatch:
            words, numbers = pa.array([word.encode() for word in number], pa.large_binary()), np.concatenate(texts)
            order = pc.sort_indices(words).to_numpy()
            parts = np.fromiter(map(crc32, words.to_pylist()), np.uint32, len(words)) % PARTS
            common = np.frexp(np.bincount(numbers, minlength=len(words)))[1]  # alike for words about as common
            order = order[np.lexsort((parts[order], -common[order]))]
            rank = np.empty(len(order), np.uint32)
            rank[order] = np.arange(len(order))
            parts = parts[order]
            by_part = np.argsort(parts, kind="stable")
            present, starts = np.unique(parts[by_part], return_index=True)
            words = words.take(pa.array(order[by_part])).to_pylist()
            dealt = [{"part": p, "words": packed(b"\xff".join(words[i:j]))} for p, i, j in zip(present.tolist(), starts, np.r_[starts, len(words)][1:], strict=True)]
            values = [chunk, dealt, doc_ids, [*map(len, texts)], packed_numbers(parts), packed_numbers(rank[numbers])]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types.values(), strict=True)], names=[*types])

        for batch in batches:
            for doc_id, text in zip(*batch.columns, strict=True):
                doc_ids.append(doc_id.as_py())
                texts.append(np.fromiter(map(number.__getitem__, split(text.as_py())), np.uint32))
                size += len(texts[-1]) + 1
                if size >= WORDS:
                    yield row()
                    chunk += 1
                    number, doc_ids, texts, size = defaultdict(count().__next__), [], [], 0
        if doc_ids:
            yield row()

    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(chunks, "chunk long, lists array<struct<part: int, words: binary>>, doc_ids array<long>, sizes array<long>, parts binary, numbers binary")


def encoded_words(lists: DataFrame, tokenizer: bytes, at_once: int = 1 << 14) -> DataFrame:
    """The ids of the words of each list, and how many each word has; a part's lists meet in a task, which encodes each word once."""
    shared = lists.sparkSession.sparkContext.broadcast(tokenizer)

    def encoded(batches):
        def found(part: int, rows: list[tuple[int, pa.Array]]) -> pa.RecordBatch:
            column = pa.concat_arrays([words for _, words in rows]).dictionary_encode()
            distinct, places = column.dictionary.cast(pa.large_string()), column.indices.to_numpy()
            ids, sizes = zip(*(words_of(shared.value).ids(distinct.slice(i, at_once).to_pylist()) for i in range(0, len(distinct), at_once)), strict=True)
            ids, sizes, start, results = np.concatenate(ids), np.concatenate(sizes), 0, []
            for chunk, words in rows:
                own = places[start : start + len(words)]
                results.append((chunk, part, packed_numbers(sizes[own]), packed_numbers(picked(ids, sizes, own)[0])))
                start += len(words)
            types = {"chunk": pa.int64(), "part": pa.int32(), "sizes": pa.binary(), "ids": pa.binary()}
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*results, strict=True), types.values(), strict=True)], names=[*types])

        last, held = None, []
        for batch in batches:
            for chunk, part, words in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if held and part != last:
                    yield found(last, held)
                    held = []
                last = part
                held.append((chunk, pa.array(unpacked(words).split(b"\xff"), pa.large_binary())))
        if held:
            yield found(last, held)

    rows = lists.select("chunk", "part", "words").repartition("part").sortWithinPartitions("part")
    return rows.mapInArrow(encoded, "chunk long, part int, sizes binary, ids binary")


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """doc_id and ids of each document."""
    tokenizer = tokenizer_file(path)
    chunks = written_by_key(numbered_words(docs, tokenizer), "numbered-words", "chunk")
    words = encoded_words(chunks.select("chunk", F.inline("lists")), tokenizer)
    found = words.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("part", "sizes", "ids"))).alias("found"))

    def joined(batches):
        for batch in batches:
            for i in range(len(batch)):
                doc_ids, lengths, parts, numbers, found = (batch.column(name)[i] for name in ("doc_ids", "sizes", "parts", "numbers", "found"))
                ends = np.cumsum(np.r_[0, np.asarray(lengths.values)])
                flat = np.empty(0, np.int32)
                if ends[-1]:
                    sizes, ids = (np.concatenate([unpacked_numbers(x) for x in found.values.field(name).to_pylist()]) for name in ("sizes", "ids"))
                    order = np.argsort(unpacked_numbers(parts.as_py()), kind="stable")  # the lists have the words by part
                    place = np.empty(len(order), np.int64)
                    place[order] = np.arange(len(order))
                    flat, after = picked(ids, sizes.astype(np.int64), place[unpacked_numbers(numbers.as_py())])
                    ends = np.r_[0, after][ends]
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([doc_ids.values, lists], names=["doc_id", "ids"])

    return chunks.drop("lists").join(found, "chunk", "left").mapInArrow(joined, "doc_id long, ids array<int>")


def piece_table(tokenizer: bytes) -> list[bytes]:
    """The bytes of each id."""
    library, letters = Tokenizer.from_buffer(tokenizer), byte_letters()
    special = {i: token.content.encode() for i, token in library.get_added_tokens_decoder().items()}
    pieces = special | {i: bytes(map(letters.__getitem__, word)) for word, i in library.get_vocab(with_added_tokens=False).items() if i not in special}
    return [pieces.get(i, b"") for i in range(max(pieces) + 1)]


def decode_documents(encoded: DataFrame, path: str | None = None, at_once: int = 256) -> DataFrame:
    """doc_id, ids and decoded text of each row; null ids count as none and give an empty text.

    Bytes that form no character, as where one was cut in two, give U+FFFD like in the library.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(piece_table(tokenizer_file(path)))

    def decoded(batches):
        pieces = pa.array(shared.value, pa.binary())
        for batch in batches:
            for start in range(0, len(batch), at_once):
                doc_ids, ids = batch.slice(start, at_once).columns
                ends = np.r_[0, np.cumsum(pc.list_value_length(ids).to_numpy())]
                joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces.take(ids.flatten())), b"")
                texts = [raw.decode(errors="replace") for raw in joined.to_pylist()]
                yield pa.RecordBatch.from_arrays([doc_ids, ids, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    rows = encoded.select(F.col("doc_id").cast("bigint"), F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))
    return rows.mapInArrow(decoded, "doc_id long, ids array<int>, text string")


def round_trip_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Number of tokens, and digests of the ids and of the text decoded from them, for each document."""
    rows = decode_documents(encode_documents(docs, path), path)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return rows.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")
    )

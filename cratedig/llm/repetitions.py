"""Periodic runs of words in texts, such as a phrase that a page repeats again and again.

A run is a stretch of words with a period q (words q apart are equal) that is at least two periods
long and can't be made longer on either side. Runs come from an enhanced suffix array, that is
suffixes in order, each one's place, and the common prefix of neighbours. Suffixes with a common
prefix of d words stand side by side in an interval. If two of them start d words apart, the text
has a square there, a stretch of d words twice in a row, and the next word ends the repetition.
Only suffixes outside an interval's largest part look for such a partner, which keeps the work near
to linear. Each square is then moved to the left as far as its period holds, and squares of one run
are merged under its smallest period.

Most words of a corpus lie in no run and are set aside first: any word of a run belongs to a short
sequence of words that its document has twice. A task works on slices of documents; its memory
grows with a slice of ``WORDS`` words or one longer document.

Words are what stands between ASCII white space. Null, empty and blank texts have none, and so no
runs. Every row is handled on its own, repeated ones alike; columns besides doc_id and text are
not looked at.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 18
LEAST = 12
RUNS = "array<struct<start:long,length:long,period:long>>"


def seen_twice(words: np.ndarray, doc: np.ndarray, size: int) -> np.ndarray:
    """Which words belong to a sequence of ``size`` words that occurs twice in their document.

    Every word of a run of at least twice ``size`` words does: the sequences that start in the run and
    end before its last period come again one period later, and both together cover it. Equal hashes
    of unlike sequences add a few words and lose none.
    """
    starts = len(words) - size + 1
    if starts < 1:
        return np.zeros(len(words), bool)
    keys = doc[:starts].astype(np.uint64)
    for k in range(size):
        keys = (keys ^ words[k : k + starts].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    twice = (counts[which] > 1).astype(np.int64)
    steps = np.zeros(len(words) + 1, np.int64)
    steps[:starts] += twice
    steps[size : size + starts] -= twice
    return np.cumsum(steps[:-1]) > 0


def suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in order and each one's place, by sorting on prefixes that double in length."""
    place, known = text.astype(np.int64), 1
    while True:
        following = np.zeros_like(place)
        following[:-known] = place[known:] + 1
        keys = place * (int(place.max()) + 2) + following
        order = np.argsort(keys)
        keys = keys[order]
        place = np.empty_like(order)
        place[order] = np.cumsum(np.r_[0, keys[1:] != keys[:-1]])
        if place[order[-1]] == len(text) - 1:
            return order, place
        known *= 2


def common_prefixes(text: list[int], order: list[int], place: list[int]) -> list[int]:
    """Length of the prefix that each suffix shares with the one before it; ``text`` ends with -1."""
    shared, size = [0] * len(order), 0
    for i, p in enumerate(place):
        if not p:
            size = 0
            continue
        j = order[p - 1]
        while text[i + size] == text[j + size]:
            size += 1
        shared[p] = size
        size = max(size - 1, 0)
    return shared


def squares(text: list[int], order: list[int], place: list[int]) -> dict[int, set[int]]:
    """Periods of the squares that the next word ends, by the place where they end."""
    found, size = defaultdict(set), len(order)

    def search(depth: int, parts: list[int], end: int) -> None:
        start, bounds = parts[0], [*parts, end]
        largest = max(range(len(parts)), key=lambda k: bounds[k + 1] - bounds[k])
        for k in range(len(parts)):
            if k == largest:
                continue
            for i in order[bounds[k] : bounds[k + 1]]:
                after, before = i + depth, i - depth
                if after < size and start <= place[after] < end and text[after] != text[after + depth]:
                    found[after + depth].add(depth)
                if before >= 0 and start <= place[before] < end and text[i] != text[i + depth]:
                    found[i + depth].add(depth)

    shared = common_prefixes(text, order, place)
    open_parts = [(0, [0])]  # intervals not closed yet, outermost first: common prefix, starts of their parts
    for at in range(1, size + 1):
        depth, start = shared[at] if at < size else 0, at - 1
        while open_parts[-1][0] > depth:
            inner, parts = open_parts.pop()
            search(inner, parts, at)
            start = parts[0]
        if open_parts[-1][0] == depth:
            open_parts[-1][1].append(at)
        else:
            open_parts.append((depth, [start, at]))
    return found


def runs(text: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, end, smallest period) of all runs of a sequence of numbers from 0."""
    order, place = (x.tolist() for x in suffix_array(text))
    text, found = [*text.tolist(), -1], []
    for end, periods in squares(text, order, place).items():
        here = []  # a run's multiples of its smallest period end in the same place
        for period in sorted(periods):
            start = end - 2 * period
            if any(period % q == 0 and start >= s for s, q in here):
                continue
            while start and text[start - 1] == text[start - 1 + period]:
                start -= 1
            here.append((start, period))
        found += [(start, end, period) for start, period in here]
    return sorted(found)


def runs_of_documents(words: np.ndarray, doc: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """(start, end, period) of the runs of at least ``least`` words within documents that follow each other."""
    kept = np.flatnonzero(seen_twice(words, doc, max(1, least // 2)))
    if not len(kept):
        return []
    apart = (np.diff(kept) != 1) | (np.diff(doc[kept]) != 0)
    stretch = np.cumsum(np.r_[0, apart])
    # A word counts as another one in each stretch, so no repetition reaches out of its stretch.
    text = np.unique(stretch << 32 | words[kept], return_inverse=True)[1]
    return [(int(kept[s]), int(kept[s]) + e - s, q) for s, e, q in runs(text) if e - s >= least]


def collapse_runs(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """doc_id, runs (by start, then period) and collapsed text of each document.

    Runs have ``least`` words or more; start is a word's number from 0. The collapsed text keeps one
    period of each run, with its words joined by single spaces.
    """
    types = [pa.int64(), pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])), pa.string()]

    def solve(doc_ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        number = defaultdict(count().__next__)
        sizes = [len(words) for words in texts]
        words = np.fromiter((number[word] for text in texts for word in text), np.int64, sum(sizes))
        starts = np.cumsum([0, *sizes])
        doc = np.repeat(np.arange(len(texts)), sizes)
        by_doc, steps = [[] for _ in texts], np.zeros(len(words) + 1, np.int64)
        for start, end, period in runs_of_documents(words, doc, least):
            i = int(doc[start])
            by_doc[i].append({"start": start - int(starts[i]), "length": end - start, "period": period})
            steps[start + period] += 1
            steps[end] -= 1
        stays = np.cumsum(steps[:-1]) == 0
        parts = [compress(text, stays[starts[i] : starts[i + 1]].tolist()) if by_doc[i] else text for i, text in enumerate(texts)]
        columns = [doc_ids, by_doc, [b" ".join(part).decode() for part in parts]]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["doc_id", "runs", "text"])

    def slices(batches):
        doc_ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(*batch.columns, strict=True):
                doc_ids.append(doc_id.as_py())
                texts.append(text.as_py().split())  # bytes, so only ASCII white space splits
                size += len(texts[-1]) + 1
                if size >= WORDS:
                    yield solve(doc_ids, texts)
                    doc_ids, texts, size = [], [], 0
        if texts:
            yield solve(doc_ids, texts)

    raw = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    return docs.select(F.col("doc_id").cast("bigint"), raw).mapInArrow(slices, f"doc_id long, runs {RUNS}, text string")


def run_digests(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Number of runs, the longest one, and digests of all runs and of the collapsed text of each document."""
    rows = collapse_runs(docs, least)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    rows = rows.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), longest.alias("longest"), F.array_join(lines, "").alias("lines"), "text")
    return rows.select(
        "doc_id", "n_runs", (-F.col("longest.before")).alias("start"), "longest.length", (-F.col("longest.shorter")).alias("period"),
        F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
        F.sha2(F.col("lines").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )

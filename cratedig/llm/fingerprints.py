"""Document fingerprints from a randomised edit embedding.

A pointer walks over the characters of a text. At each step it writes down the character it
stands on, then stays or moves on by one, as a random bit for this step and character says. All
texts share the bits. After an edit two walks soon fall into step again, so texts a few edits
apart give sequences that differ in few places: edit distance becomes Hamming distance.

A walk starts anew where a hash of the next characters says so, and after ``SEGMENT`` characters at the
latest. An insertion thus changes the segment that it is in, and the others stay as they are, wherever
they move. Segments of many texts are walked side by side. A fingerprint keeps a byte for each of
``SLOTS`` random places. The segment of a place is drawn by the characters at its start, in proportion
to its length, so texts that share segments look at the same ones. The likeness of two fingerprints is
their share of equal bytes.

Documents with alike fingerprints form groups. Fingerprints that agree in a band of slots are candidates,
and each candidate is verified by the whole fingerprint. See ``near_groups``.

A null text counts as an empty one; all empty texts share one fingerprint of zeros.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cratedig.llm.components import connected_components
from cratedig.session import written

SEGMENT = 128
NEARBY, RARITY, APART = 8, 64, 16  # characters hashed for a cut, one in how many cuts, and least distance of cuts
GATHERED = 1 << 22  # characters worked on at once, or one longer text
STEPS = 2 * SEGMENT  # a walk gets through a segment in about so many
SLOTS = 128
BAND = 4  # slots of a band: fingerprints alike in 80 % of the slots differ in 25 at most, so they share 7 of 32 bands or more
CROWD = 1024  # fingerprints of a band and of one side that are compared at once
ROWS = 1 << 14  # segments walked at once
_random = np.random.default_rng(20240229)
#: Whether to move on, for each step and character class; class 0 is the end of a segment.
MOVES = _random.integers(0, 2, (STEPS, 256), dtype=np.int64)
MOVES[:, 0] = 0


SALTS = _random.integers(1, 1 << 32, SLOTS, dtype=np.uint32)


def _places() -> list[np.ndarray]:
    """For each slot the places that have the lowest priority of all up to them, in ascending order.

    The next such place after the t-th is beyond place x with probability t / x.
    """
    slots = []
    for _ in range(SLOTS):
        found, at = [0], 1
        while at < STEPS:
            at = int(at / (1 - _random.random())) + 1
            found.append(at - 1)
        slots.append(np.array(found))
    return slots


PLACES = _places()


def classes(text: str) -> np.ndarray:
    """A class from 1 to 255 for each character."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.maximum((points * np.uint32(2654435761)) >> np.uint32(24), 1).astype(np.uint8)


def spread(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 32-bit numbers."""
    h = (h ^ (h >> np.uint32(16))) * np.uint32(2246822519)
    h = (h ^ (h >> np.uint32(13))) * np.uint32(3266489917)
    return h ^ (h >> np.uint32(16))


def segments(flat: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and start hashes of the segments of texts that lie from ``first`` to ``last`` in ``flat``.

    At least ``NEARBY`` zeros follow each text. Of cuts close together, as in repeated characters, the first counts.
    """
    near = np.zeros(len(flat), np.uint32)
    for k in range(NEARBY):
        near *= np.uint32(16777619)
        near[: len(flat) - k] += flat[k:]
    near = spread(near)
    cut = (near < (1 << 32) // RARITY) & (flat > 0)
    so_far = np.r_[np.zeros(APART + 1, np.int32), np.cumsum(cut, dtype=np.int32)]
    cut &= so_far[APART : APART + len(flat)] == so_far[: len(flat)]
    cut[first] = cut[last] = True
    at = np.flatnonzero(cut)
    gaps = np.diff(np.r_[at, len(flat)])
    pieces = -(-gaps // SEGMENT)
    within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(at, pieces) + SEGMENT * within
    lengths = np.minimum(np.repeat(gaps, pieces) - SEGMENT * within, SEGMENT)
    real = flat[starts] > 0
    return starts[real], lengths[real], near[starts[real]]


def fingerprints_of(texts: list[np.ndarray]) -> np.ndarray:
    """Fingerprints of texts given as character classes, a row each."""
    out = np.zeros((len(texts), SLOTS), np.uint8)
    flat = np.concatenate([x for codes in texts for x in (codes, np.zeros(SEGMENT, np.uint8))])
    sizes = np.array([len(codes) for codes in texts])
    first = np.cumsum(sizes + SEGMENT) - sizes - SEGMENT
    starts, lengths, near = segments(flat, first, first + sizes)
    if not len(starts):
        return out
    full = np.flatnonzero(sizes)
    begins, number = np.searchsorted(starts, first[full]), np.arange(len(starts))
    chosen, step = np.empty((SLOTS, len(full)), np.int64), np.empty((SLOTS, len(full)), np.int64)
    for slot in range(SLOTS):
        drawn = (spread(near ^ SALTS[slot]).astype(np.float32) + 1) / np.float32(2**32 + 2**10)
        late = (-np.log(drawn) / lengths.astype(np.float32)).astype(np.float32)
        late = np.maximum(late, 0).view(np.int32).astype(np.int64) << 32 | number
        chosen[slot] = np.minimum.reduceat(late, begins) & 0xFFFFFFFF
        step[slot] = PLACES[slot][np.searchsorted(PLACES[slot], 2 * lengths[chosen[slot]]) - 1]
    rows, row = np.unique(chosen.ravel(), return_inverse=True)
    step, found = np.minimum(step.ravel(), STEPS - 4), np.empty(chosen.size, np.uint8)
    order = np.argsort(row, kind="stable")
    row, step = row[order], step[order]
    for start in range(0, len(rows), ROWS):
        part = rows[start : start + ROWS]
        grid = flat[starts[part][:, None] + np.arange(SEGMENT + 1)]
        grid[np.arange(SEGMENT + 1) >= lengths[part][:, None]] = 0
        walked = walk(grid)
        lo, hi = np.searchsorted(row, [start, start + ROWS])
        r, s = row[lo:hi] - start, step[lo:hi]
        mixed = np.zeros(hi - lo, np.uint32)
        for k in range(4):  # four steps in a row seldom agree by chance
            mixed = (mixed ^ walked[s + k, r]) * np.uint32(16777619) + np.uint32(2166136261)
        mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(2246822519)
        found[order[lo:hi]] = (mixed >> np.uint32(24)).astype(np.uint8)
    out[full] = found.reshape(SLOTS, -1).T
    return out


def fingerprints(pairs: list[tuple[str, int, str]]) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of texts and of their edited versions.

    A pair is a text, how many of its first characters stay, and what follows them in the edited text.
    """
    done, held, size = [np.zeros((0, SLOTS), np.uint8)], [], 0
    for text, stay, rest in pairs:
        codes = classes(text)
        held += [codes, np.concatenate([codes[:stay], classes(rest)])]
        size += len(held[-2]) + len(held[-1])
        if size >= GATHERED:
            done.append(fingerprints_of(held))
            held, size = [], 0
    if held:
        done.append(fingerprints_of(held))
    out = np.concatenate(done)
    return out[::2], out[1::2]


def walk(grid: np.ndarray) -> np.ndarray:
    """The characters that the walk over each row writes down, by step and row."""
    out = np.empty((STEPS, len(grid)), np.uint8)
    flat, at = np.ascontiguousarray(grid).ravel(), np.arange(len(grid)) * grid.shape[1]
    for step in range(STEPS):
        flat.take(at, out=out[step], mode="clip")
        at += MOVES[step].take(out[step])
    return out


def _results(texts: list[str], following: list[str]) -> dict[str, pa.Array]:
    """Results of texts that each have the one after them in ``following``."""
    pairs = []
    for text, after in zip(texts, following, strict=True):
        moved = len(text) // 3
        pairs.append((text, len(text) - moved, after[:moved]))
    own, edited = fingerprints(pairs)
    return {
        "n_chars": pa.array([len(t) for t in texts], pa.int64()),
        "edited_sha256": pa.array([sha256((t[:stay] + rest).encode()).hexdigest() for t, stay, rest in pairs], pa.string()),
        "fingerprint": pa.array([x.tobytes() for x in own], pa.binary()),
        "edited_fingerprint": pa.array([x.tobytes() for x in edited], pa.binary()),
        "near_edited": pa.array((own == edited).mean(axis=1), pa.float64()),
    }


RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, near_edited double"
#: The last document of a task awaits the first one of the next: its text, and the first one's.
OPEN = "task int, last_text string, first_text string, first_fingerprint binary, next_fingerprint binary"


def _likeness(a: bytes, b: bytes) -> float:
    return float((np.frombuffer(a, np.uint8) == np.frombuffer(b, np.uint8)).mean())


def edited_likeness(docs: DataFrame, at_once: int = 512) -> DataFrame:
    """Fingerprint each document and an edited version that ends like the next document begins.

    In the edited text the last third (rounded down) gives way to as many first characters of the
    next document by descending doc_id, or all it has; after the last comes the first. Equal ids go
    by text, null ids last. near_edited and near_next are the likenesses to the edited text and to
    the next document. Texts move once, to be sorted; the last document of each task is finished in
    a second step, for which one row a task is put in order.
    """
    order = [F.col("doc_id").desc_nulls_last(), F.col("text").asc()]
    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))

    def in_order(batches):
        ids, held, first, first_print, waiting = [], [], None, None, None

        def finish(n: int) -> pa.RecordBatch:
            """Rows of the first ``n`` held documents; the row before gets the fingerprint of the first."""
            found = _results(held[:n], held[1 : n + 1])
            rows = [pa.array(ids[:n], pa.int64()), *found.values(), *(pa.nulls(n, t) for t in (pa.int32(), pa.string(), pa.string(), pa.binary()))]
            prints = found["fingerprint"].to_pylist()
            return rows, prints

        def joined(rows, following) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([*rows, pa.array(following, pa.binary())], names=names)

        for batch in batches:
            for start in range(0, len(batch), at_once):
                part = batch.slice(start, at_once)
                ids += part.column(0).to_pylist()
                held += part.column(1).to_pylist()
                first = held[0] if first is None else first
                if n := len(held) - 1:
                    rows, prints = finish(n)
                    first_print = first_print or prints[0]
                    if waiting:  # the last row of the part before knows its next fingerprint now
                        yield joined(waiting[0], [*waiting[1][1:], prints[0]])
                    waiting, ids, held = (rows, prints), ids[n:], held[n:]
        if held:
            own = _results(held, [""])
            last_print = own["fingerprint"].to_pylist()[0]
            if waiting:
                yield joined(waiting[0], [*waiting[1][1:], last_print])
            ends = [[TaskContext.get().partitionId()], held, [first], [first_print or last_print], [None]]
            types = [pa.int32(), pa.string(), pa.string(), pa.binary(), pa.binary()]
            last = [pa.array(ids, pa.int64()), *own.values(), *(pa.array(x, t) for x, t in zip(ends, types, strict=True))]
            yield pa.RecordBatch.from_arrays(last, names=names)

    names = [x.split()[0] for x in f"{RESULT}, {OPEN}".split(", ")]
    found = written(texts.repartitionByRange(order[0]).sortWithinPartitions(*order).mapInArrow(in_order, f"{RESULT}, {OPEN}"), "fingerprints")
    by_task = W.orderBy("task")

    def following(column: str):
        whole = by_task.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
        return F.coalesce(F.lead(column).over(by_task), F.first(column).over(whole))

    def last_of_tasks(batches):
        for batch in batches:
            columns = batch.to_pydict()
            own = _results(columns["last_text"], columns["next_text"])
            yield pa.RecordBatch.from_arrays([batch.column(0), *own.values(), batch.column(3)], names=[*names[:6], "next_fingerprint"])

    ends = found.where("task is not null").select(
        "doc_id", "last_text", following("first_text").alias("next_text"), following("first_fingerprint").alias("next_fingerprint")
    )
    ends = ends.mapInArrow(last_of_tasks, f"{RESULT}, next_fingerprint binary")
    rows = found.where("task is null").select(*ends.columns).unionByName(ends)

    @F.pandas_udf("double")
    def likeness(a, b):
        return a.combine(b, _likeness)

    return rows.select(
        "doc_id", "n_chars", "edited_sha256", F.lower(F.hex("fingerprint")).alias("fingerprint"),
        F.lower(F.hex("edited_fingerprint")).alias("edited_fingerprint"), "near_edited",
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )


def _band_key(band: Column, *within: str) -> Column:
    """A key for the bytes that a fingerprint has in a band."""
    return F.xxhash64(*within, band, F.substring("print", band * BAND + 1, F.lit(BAND)))


def _alike(a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """Which rows of two arrays of fingerprints are alike."""
    return (a == b).sum(axis=-1) >= least * SLOTS


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, SLOTS)


def _open_bands(rows: DataFrame) -> DataFrame:
    """The rows whose key several groups have.

    ``largest`` tells the rows of the group with most rows of the key, ``most`` is their number, and ``others`` that of all other rows.
    """
    of_groups = rows.groupBy("key", "root").agg(F.count(F.lit(1)).alias("n"))
    keys = of_groups.groupBy("key").agg(F.sum("n").alias("all"), F.max(F.struct("n", "root")).alias("top")).where("all > top.n")
    keys = keys.select("key", F.col("top.root").alias("top"), F.col("top.n").alias("most"), (F.col("all") - F.col("top.n")).alias("others"))
    return rows.join(keys, "key").withColumn("largest", F.col("root") == F.col("top")).drop("top")


def _dealt(rows: DataFrame, crowd: int) -> DataFrame:
    """Rows of ``_open_bands`` under new keys, so that any two of different groups meet in one with about two ``crowd`` rows at most.

    The largest group of a key needs no comparison within itself. It is dealt into blocks, and only the other rows
    are copied to each of them. The number of rows so grows in proportion to a group. Only where more than
    ``crowd`` rows are of other groups, they are dealt into blocks as well, which meet two by two.
    """
    blocks, other_blocks = (F.ceil(F.col(n) / crowd).cast("int") for n in ("most", "others"))
    block, other = (F.pmod(F.xxhash64("id"), n).cast("int") for n in (blocks, other_blocks))
    each, each_other = (F.sequence(F.lit(0), n - 1) for n in (blocks, other_blocks))
    with_others = F.transform(each_other, lambda i: F.xxhash64("key", F.lit(0), block, i))
    with_largest = F.transform(each, lambda i: F.xxhash64("key", F.lit(0), i, other))
    among_others = F.transform(F.filter(each_other, lambda i: i != other), lambda i: F.xxhash64("key", F.lit(1), F.least(i, other), F.greatest(i, other)))
    keys = F.when(F.col("largest"), with_others).otherwise(F.concat(with_largest, among_others))
    return rows.select(F.explode(keys).alias("key"), "largest", "id", "root", "print")


def near_groups(prints: DataFrame, least: float = 0.8, crowd: int = CROWD) -> DataFrame:
    """``print`` and ``group_id`` of each distinct fingerprint; links of a likeness of ``least`` lead to the smallest doc_id.

    ``prints`` has doc_id and print, the fingerprint's bytes. Equal fingerprints count once.

    1. Each fingerprint is compared with the one of the smallest doc_id in each of its bands. This joins
       large groups of near copies at little cost.
    2. Where a band still holds several groups, all its fingerprints are compared with those of other
       groups, in blocks by many tasks. Bands with more than ``crowd`` fingerprints outside of their largest
       group are first split by each later band, as alike fingerprints share several. See ``_dealt``.

    As alike fingerprints differ in few slots, they share one of the first ``bands`` bands for sure, and a later one of the next.
    """
    every = SLOTS // BAND
    bands = min(int(SLOTS * (1 - least)) + 1, every)
    distinct = written(prints.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("id")), "distinct-prints")
    keys = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda i: F.struct(_band_key(i).alias("key"), i.alias("band")))
    keys = distinct.select("id", F.inline(keys))
    # Most bands are in one fingerprint only. Those of several are written, so Spark knows their size and moves no others if they are few.
    common = written(keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"), "common-bands")
    shared = written(keys.join(common, "key"), "shared-bands")
    first = shared.groupBy("key").agg(F.min("id").alias("first"))

    def verified(batches):
        for batch in batches:
            alike = _alike(_matrix(batch.column(2)), _matrix(batch.column(3)), least)
            yield batch.select([0, 1]).filter(pa.array(alike))

    pairs = shared.join(first, "key").where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b")).distinct()
    pairs = pairs.join(distinct.select(F.col("id").alias("a"), F.col("print").alias("x")), "a")
    pairs = pairs.join(distinct.select(F.col("id").alias("b"), F.col("print").alias("y")), "b").select("a", "b", "x", "y")
    links = written(pairs.mapInArrow(verified, "a long, b long"), "print-links")
    groups = connected_components(links).select("id", F.col("component_id").alias("root"))

    rooted = shared.join(groups, "id", "left").select("key", "band", "id", F.coalesce("root", "id").alias("root"))
    open_ = written(_open_bands(rooted).join(distinct, "id"), "open-bands")
    crowded = (F.col("others") > crowd) & F.lit(bands < every)  # else alike fingerprints may share a single band
    later = F.transform(F.sequence(F.col("band") + 1, F.lit(bands)), lambda i: _band_key(i, "key"))
    split = _open_bands(open_.where(crowded).select(F.explode(later).alias("key"), "id", "root", "print"))
    rows = _dealt(open_.where(~crowded).select(split.columns).unionByName(split), crowd)

    def compared(batches):
        """Links between groups among the rows of each key; rows come sorted by key, those of its largest group last."""
        held = None

        def found(table: pa.Table) -> pa.RecordBatch:
            key, largest, ids, roots = (table.column(i).to_numpy() for i in range(4))
            matrix, starts = _matrix(table.column(4)), np.flatnonzero(np.r_[True, key[1:] != key[:-1], True])
            a, b = [ids[:0]], [ids[:0]]
            for start, end in zip(starts[:-1], starts[1:], strict=True):
                for i in range(start, end - max(int(largest[start:end].sum()), 1)):
                    near = np.flatnonzero(_alike(matrix[i], matrix[i + 1 : end], least)) + i + 1
                    if len(near) and len(near := near[roots[near] != roots[i]]):
                        near = near[np.unique(roots[near], return_index=True)[1]]  # one link to each other group
                        a.append(np.full(len(near), ids[i]))
                        b.append(ids[near])
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (a, b)], names=["a", "b"])

        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            key = held.column(0).to_numpy()
            whole = int(np.searchsorted(key, key[-1])) if len(key) else 0  # the last key may go on
            if whole:
                yield found(held.slice(0, whole))
                held = held.slice(whole)
        if held is not None and len(held):
            yield found(held)

    more = rows.repartition("key").sortWithinPartitions("key", "largest").mapInArrow(compared, "a long, b long")
    groups = connected_components(links.unionByName(more.distinct()))
    return distinct.join(groups, "id", "left").select("print", F.coalesce("component_id", "id").alias("group_id"))


def grouped_likeness(docs: DataFrame) -> DataFrame:
    """``edited_likeness`` with each document's ``group_id``, the smallest doc_id of those with alike fingerprints.

    Documents without an id join the group of an equal fingerprint, or have none.
    """
    rows = edited_likeness(docs)
    groups = near_groups(rows.select("doc_id", F.unhex("fingerprint").alias("print")))
    return rows.join(groups.select(F.lower(F.hex("print")).alias("fingerprint"), "group_id"), "fingerprint", "left").select(*rows.columns, "group_id")

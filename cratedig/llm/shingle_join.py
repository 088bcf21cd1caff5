"""Groups of near-duplicate documents: a Jaccard join of word n-grams over parity sketches.

A document is the set of its n-grams of words, each hashed to 64 bits. In a parity sketch every
n-gram flips one bit, so two sketches differ in at most as many bits as the sets differ in n-grams.
At a Jaccard similarity of j, sets of a and b n-grams differ in at most (1 - j) / (1 + j) * (a + b)
of them. Cut a sketch into one part more than that, and by the pigeonhole principle two similar
documents agree in a part. The number of parts depends on the size, so documents are joined within
size bands, each a factor of two wide; a document near a band's end also takes part in the next one.

- A part stands for a long sparse stretch of bits and is compared by the XOR of its n-grams' hashes.
- Similar documents agree not in one part but in a third of them or more, so ``KEYS`` parts are
  enough: at the threshold itself they all differ once in a billion pairs. Small documents, with
  fewer parts, are cut several times instead. Parts without n-grams are left out.
- Equal sets are joined once. Then each document is verified against the first of those it shares
  most parts with, which joins groups of copies without their pairs. Documents that still share a
  part but no component are compared by a dense bit sketch: pairs whose sketches differ in more bits
  than similar sets may are dropped, all others are verified. No count is capped.
- A part in very many documents, as from a common passage, counts like any other: its documents are
  dealt into blocks, and many tasks compare a pair of blocks each.

Verification is exact on the n-gram sets. Texts with fewer words than n are one n-gram; texts without
words, or null, link with nothing. Rows of equal doc_id count as one document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.llm.components import connected_components
from cratedig.session import written

KEYS = 48
#: Documents that share a part before it counts as common and is compared in blocks of about so many.
COMMON = 1000
ODD = (np.random.default_rng(11).integers(1, 1 << 62, KEYS, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)
SKETCH = "doc_id long, n_shingles long, h1 long, h2 long, keys array<long>, bits binary"


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingles(text: str | None, n: int = 5) -> np.ndarray:
    """The sorted set of hashes of a text's n-grams of words; A-Z count as a-z."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(n, len(words))
    grams = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashes[k : len(words) - width + 1 + k]
    return np.unique(mix(grams))


def part_keys(grams: np.ndarray, band: int, most: float) -> np.ndarray:
    """Keys of the parts of a set's sketch for a size band."""
    parts = int(most * 2 * (2 ** (band + 1) - 1)) + 1
    cuts = max(1, KEYS // parts)
    part = ((grams[:, None] * ODD[:cuts]) >> np.uint64(33)) % np.uint64(parts) + np.arange(cuts, dtype=np.uint64) * np.uint64(parts)
    kept = part < KEYS
    sums = np.zeros(KEYS, np.uint64)
    np.bitwise_xor.at(sums, part[kept], np.broadcast_to(mix(grams)[:, None], part.shape)[kept])
    at = np.flatnonzero(sums)
    return mix(sums[at] + (np.uint64(band * KEYS) + at.astype(np.uint64)) * ODD[0])


def sketch(grams: np.ndarray, share: float) -> tuple[np.ndarray, bytes]:
    """Keys and dense bit sketch of a set; ``share`` is the similarity threshold."""
    size, most = len(grams), (1 - share) / (1 + share)
    band = size.bit_length() - 1
    keys = [part_keys(grams, band, most)]
    if size / share >= 2 ** (band + 1):
        keys.append(part_keys(grams, band + 1, most))
    width = max(64, 2 ** (band + 2))
    bits = np.bincount((grams & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.concatenate(keys), np.packbits(bits.astype(np.uint8), bitorder="little").tobytes()


def folded(bits: list[bytes]) -> np.ndarray:
    """Bit sketches as rows of one width: a wider one is folded by XOR of its halves."""
    width = min(map(len, bits))
    rows = np.empty((len(bits), width), np.uint8)
    for i, each in enumerate(bits):
        rows[i] = np.bitwise_xor.reduce(np.frombuffer(each, np.uint8).reshape(-1, width), axis=0)
    return rows


def in_blocks(rows: DataFrame, most: int) -> DataFrame:
    """Deal the documents of each key into blocks of about ``most``, so that many tasks compare a common part.

    ``rows`` has key, doc_id and docs, the documents of the key. A document is in one block, ``own``,
    and has a row for each pair of blocks (low, high) with that block: two documents of different
    blocks meet once, those of one block in the pair of the block with itself.
    """
    blocks = F.ceil(F.col("docs") / most).cast("int")
    rows = rows.withColumn("own", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return rows.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("other", "docs")


def close_pairs(ids, roots, sizes, bits, own, across: bool, share: float, block: int = 512):
    """Pairs of different components whose sizes and bit sketches allow the similarity.

    With ``across``, only pairs of documents from different blocks (``own``) are compared.
    """
    rows, most = folded(bits).view(np.uint64), (1 - share) / (1 + share)
    for i in range(0, len(ids), block):
        for j in range(0, i + 1, block):
            a, b = slice(i, i + block), slice(j, j + block)
            may = (roots[a][:, None] != roots[b]) & ((own[a][:, None] != own[b]) | (not across)) & (np.minimum(sizes[a][:, None], sizes[b]) >= share * np.maximum(sizes[a][:, None], sizes[b]))
            x, y = np.nonzero(may)
            for start in range(0, len(x), 1 << 16):
                u, v = x[start : start + (1 << 16)] + i, y[start : start + (1 << 16)] + j
                apart = np.bitwise_count(rows[u] ^ rows[v]).sum(axis=1, dtype=np.int64)
                near = (apart <= most * (sizes[u] + sizes[v]) + 1e-6) & (ids[u] > ids[v])
                yield ids[u][near], ids[v][near]
                near = (apart <= most * (sizes[u] + sizes[v]) + 1e-6) & (ids[u] < ids[v]) & (i != j)
                yield ids[v][near], ids[u][near]


def near_groups(docs: DataFrame, percent: int = 80, n: int = 5) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links lead to, of each document.

    Documents are linked when 100 * intersection >= ``percent`` * union of their sets of n-grams.
    """
    share = percent / 100

    def sketched(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                grams = shingles(text.as_py(), n)
                keys, bits = sketch(grams, share) if len(grams) > 3 and doc_id is not None else (None, None)
                total = np.bitwise_xor.reduce(grams, initial=np.uint64(0)), mix(grams).sum(dtype=np.uint64)
                rows.append((doc_id, len(grams), *(int(h.astype(np.int64)) for h in total), None if keys is None else keys.view(np.int64), bits))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip([*zip(*rows, strict=True)] or [()] * 6, types, strict=True)], names=sketch_names)

    sketch_names = [x.split()[0] for x in SKETCH.split(", ")]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sets = written(texts.mapInArrow(sketched, SKETCH), "sketches")

    whole = sets.where("n_shingles > 0 and doc_id is not null")
    equal = written(whole.groupBy("n_shingles", "h1", "h2").agg(F.min("doc_id").alias("id")), "equal-sets")
    same = whole.join(equal, ["n_shingles", "h1", "h2"]).where("doc_id != id").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    heads = sets.join(equal.select(F.col("id").alias("doc_id"), "h1"), ["doc_id", "h1"], "semi").where("keys is not null")

    keys = heads.select("doc_id", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("docs"), F.min("doc_id").alias("first")).where("docs > 1")
    shared = written(keys.join(shared, "key"), "shared-parts")

    def verified(pairs: DataFrame, held: DataFrame) -> DataFrame:
        """The pairs (a, b) whose sets are similar; ``held`` has the texts."""
        both = pairs.join(held.select(F.col("doc_id").alias("a"), F.col("text").alias("x")), "a")
        both = both.join(held.select(F.col("doc_id").alias("b"), F.col("text").alias("y")), "b").select("a", "b", "x", "y")

        def similar(batches):
            last, other = None, None
            for batch in batches:
                kept = []
                for x, y in zip(batch.column(2), batch.column(3), strict=True):
                    y = y.as_py()
                    if y != last:  # many documents in a row have the same partner
                        last, other = y, shingles(y, n)
                    own = shingles(x.as_py(), n)
                    common = len(np.intersect1d(own, other, assume_unique=True))
                    kept.append(100 * common >= percent * (len(own) + len(other) - common))
                yield batch.select([0, 1]).filter(pa.array(kept, pa.bool_()))

        return both.mapInArrow(similar, "a long, b long")

    held = written(texts.join(shared.select("doc_id").distinct(), "doc_id"), "candidate-texts")
    votes = shared.where("doc_id != first").groupBy("doc_id", "first").count()
    best = votes.groupBy(F.col("doc_id").alias("a")).agg(F.max(F.struct("count", -F.col("first")))["col2"].alias("b"))
    links = written(verified(best.select("a", (-F.col("b")).alias("b")), held), "near-links")
    roots = connected_components(links)

    rooted = shared.select("key", "doc_id").join(roots.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    rooted = written(rooted.select("key", "doc_id", F.coalesce("component_id", "doc_id").alias("root")), "rooted-parts")
    mixed = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count(F.lit(1)).alias("docs")).where("low < high").select("key", "docs")
    left = in_blocks(rooted.join(mixed, "key").join(heads.select("doc_id", "n_shingles", "bits"), "doc_id"), COMMON)

    def candidates(batches):
        held = None

        def found(rows: pa.Table, ends: np.ndarray):
            """Pairs of the groups that end at ``ends``, in batches of bounded size."""
            ids, roots, sizes, bits, own, low, high = (rows[c].to_numpy() for c in names)
            pairs, start, size = [], 0, 0
            for end in ends:
                group = slice(start, end)
                for near in close_pairs(ids[group], roots[group], sizes[group], bits[group], own[group], low[start] != high[start], share):
                    pairs.append(near)
                    size += len(near[0])
                    if size > 1 << 20:
                        yield as_batch(pairs)
                        pairs, size = [], 0
                start = end
            yield as_batch(pairs)

        def as_batch(pairs: list) -> pa.RecordBatch:
            a, b = map(np.concatenate, zip(*pairs, strict=True)) if pairs else (np.empty(0, np.int64),) * 2
            once = np.unique(np.c_[a, b], axis=0)
            return pa.RecordBatch.from_arrays([pa.array(once[:, 0]), pa.array(once[:, 1])], names=["a", "b"])

        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held else table
            place = np.stack([table[c].to_numpy() for c in group_by])
            ends = np.flatnonzero((place[:, 1:] != place[:, :-1]).any(axis=0)) + 1
            yield from found(table, ends)
            held = table.slice(ends[-1] if len(ends) else 0)  # the last group may go on in the next batch
        if held:
            yield from found(held, np.array([len(held)]))

    group_by, names = ["key", "low", "high"], ["doc_id", "root", "n_shingles", "bits", "own", "low", "high"]
    rows = left.select("key", *names).repartition(*group_by).sortWithinPartitions(*group_by)
    more = written(rows.mapInArrow(candidates, "a long, b long").distinct(), "candidate-pairs")
    groups = connected_components(links.union(verified(more, held)).union(same))
    return (
        sets.select("doc_id", "n_shingles")
        .join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without those that have a near duplicate of smaller doc_id in their group."""
    others = near_groups(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)

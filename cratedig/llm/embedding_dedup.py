"""Near-duplicate embeddings by an inverted multi-index.

Vectors are cut in half, and each half has a codebook of its own. The pairs of codewords form a
grid whose cells hold all vectors; codebooks of k words give k * k cells. A vector visits cells
in ascending order of its distance to them, and is compared there by exact cosine. A link found
from one side only counts for both.

The number of cells to visit follows from a target recall. Sample vectors are turned in random
directions until their cosine is just the threshold, the hardest case, and it is seen how far down
the order the turned vectors lie. The sample bounds only the fit: every vector is indexed.

Equal vectors are compared once. A crowded cell is compared in blocks of bounded size, which give
counts of links and a tree over what is linked, never the pairs.

Vectors that are null, zero, of another length than most, or that hold null, infinite or NaN
components link with nothing, and neither do those without a label. Rows of equal vec_id are rows
of their own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.llm.components import connected_components
from cratedig.session import written

SAMPLE = 8192
IN_CELL = 64
BLOCK = 2048
NO_ID = np.iinfo(np.int64).max


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows of length 1, in double precision; scaled first, so that no square over- or underflows."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def distances(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Squared distances of points to codewords."""
    return (points**2).sum(1)[:, None] - 2 * points @ words.T + (words**2).sum(1)


def codebook(points: np.ndarray, size: int, draw: np.random.Generator) -> np.ndarray:
    """Codewords by k-means."""
    words = points[draw.choice(len(points), size, replace=False)]
    for _ in range(12):
        nearest = distances(points, words).argmin(axis=1)
        for k in np.unique(nearest):
            words[k] = points[nearest == k].mean(axis=0)
    return words


def cells_in_order(points: np.ndarray, books: tuple[np.ndarray, np.ndarray], count: int) -> np.ndarray:
    """The ``count`` nearest cells of each point, nearest first.

    With both halves' codewords sorted by distance, the pair at places i and j has (i + 1)(j + 1) - 1
    pairs before it, so only pairs with (i + 1)(j + 1) up to ``count`` are looked at.
    """
    half, k = points.shape[1] // 2, len(books[1])
    first, second = distances(points[:, :half], books[0]), distances(points[:, half:], books[1])
    i, j = np.array([(i, j) for i in range(len(books[0])) for j in range(k) if (i + 1) * (j + 1) <= count]).T
    a, b = first.argsort(axis=1, kind="stable")[:, i], second.argsort(axis=1, kind="stable")[:, j]
    total = np.take_along_axis(first, a, 1) + np.take_along_axis(second, b, 1)
    return np.take_along_axis(a * k + b, total.argsort(axis=1, kind="stable")[:, :count], 1)


def visits_for(points: np.ndarray, books, least: float, recall: float, draw: np.random.Generator) -> int:
    """How many cells to visit to find neighbours at cosine ``least`` with the given recall."""
    aside = draw.standard_normal(points.shape)
    aside = unit(aside - (aside * points).sum(1, keepdims=True) * points)
    turned = least * points + np.sqrt(1 - least**2) * aside
    half = points.shape[1] // 2
    first, second = distances(points[:, :half], books[0]), distances(points[:, half:], books[1])
    a, b = np.divmod(cells_in_order(turned, books, 1)[:, 0], len(books[1]))
    place = [np.count_nonzero(x[:, None] + y < x[i] + y[j]) for x, y, i, j in zip(first, second, a, b, strict=True)]  # cells nearer than that one
    return int(np.quantile(place, recall)) + 1


def near_vectors(vectors: DataFrame, least: float = 0.93, recall: float = 0.995) -> DataFrame:
    """vec_id, n_links, component_id and kept for each row of ``vectors`` (vec_id, embedding, label).

    Two vectors of one label are linked from a cosine of ``least`` on. component_id is the smallest
    vec_id that links lead to, and kept marks the rows with that id.
    """
    given = vectors.select(F.col("vec_id").cast("bigint"), "label", "embedding")
    sound = F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0)
    sound &= F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    lengths = given.where(sound).groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    if not lengths:
        return given.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    fits = F.coalesce(sound & (F.size("embedding") == lengths[0].n), F.lit(False))
    key = [F.xxhash64("embedding").alias("h1"), F.hash("embedding").alias("h2")]
    rows = given.where(fits).select("vec_id", "label", *key, "embedding")
    distinct = written(
        rows.groupBy("label", "h1", "h2").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("vector")),
        "distinct-vectors",
    )
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0]
    sample = distinct.orderBy(F.xxhash64("h1", "h2")).limit(SAMPLE).select("vector").toPandas()["vector"]
    points, draw = unit(np.stack(sample)), np.random.default_rng(7)
    size = int(np.clip(np.sqrt(largest / IN_CELL), 1, max(1, len(points) // 8)))
    half = points.shape[1] // 2
    books = codebook(points[:, :half], size, draw), codebook(points[:, half:], size, draw)
    visits = visits_for(points, books, least, recall, draw)

    @F.pandas_udf("array<int>")
    def cells(vector: pd.Series) -> pd.Series:
        return pd.Series([*cells_in_order(unit(np.stack(vector)), books, visits).astype(np.int32)])

    placed = written(distinct.withColumn("cells", cells("vector")), "placed-vectors")
    guests = placed.select("label", F.explode("cells").alias("cell"), "id", "copies", "vector", F.slice("cells", 1, 1).alias("cells"))
    members = placed.withColumn("cell", F.col("cells")[0]).select(*guests.columns)
    blocks = lambda rows, name: rows.groupBy("label", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name))
    grid = written(blocks(members, "m").join(blocks(guests, "g"), ["label", "cell"]), "cell-blocks")

    def dealt(rows: DataFrame, own: str, other: str, guest: bool) -> DataFrame:
        """Each row in a block of its side, once for every block of the other side."""
        rows = rows.join(grid, ["label", "cell"]).withColumn(f"{own}_at", F.pmod(F.xxhash64("id"), own).cast("int"))
        rows = rows.withColumn(f"{other}_at", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        return rows.select("label", "cell", "m_at", "g_at", "id", "copies", "vector", "cells", F.lit(guest).alias("guest"))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        guest = block["guest"].to_numpy()
        if guest.all() or not guest.any():  # nothing to compare with
            return pd.DataFrame({"id": [], "links": [], "root": []}, dtype=np.int64)
        points, ids, copies = unit(np.stack(block["vector"])), block["id"].to_numpy(), block["copies"].to_numpy()
        near = points[guest] @ points[~guest].T >= least
        near |= ids[guest][:, None] == ids[~guest]
        homes, at = np.unique(np.concatenate(block["cells"].to_numpy()[guest]), return_inverse=True)
        visited = np.stack(block["cells"].to_numpy()[~guest])
        seen = np.stack([(visited == home).any(axis=1) for home in homes])  # members that visit a guest's own cell find it there themselves
        links, back_links = near @ copies[~guest], copies[guest] @ (near & ~seen[at])
        mine, theirs = ids[guest], ids[~guest]
        while True:  # the smallest id spreads over what is linked within the block
            spread = np.minimum(mine, np.where(near, theirs, NO_ID).min(axis=1, initial=NO_ID))
            back = np.minimum(theirs, np.where(near, spread[:, None], NO_ID).min(axis=0, initial=NO_ID))
            if (spread == mine).all() and (back == theirs).all():
                break
            mine, theirs = spread, back
        found = pd.DataFrame({"id": np.r_[ids[guest], ids[~guest]], "links": np.r_[links, back_links], "root": np.r_[mine, theirs]})
        return found[(found["links"] > 0) | (found["id"] != found["root"])]

    both = dealt(members, "m", "g", False).union(dealt(guests, "g", "m", True))
    found = written(both.groupBy("label", "cell", "m_at", "g_at").applyInPandas(compare, "id long, links long, root long"), "vector-links")
    linked = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg((F.sum("links") - 1).alias("n_links"))
    classes = distinct.select("label", "h1", "h2", "id").join(counts, "id", "left").join(linked, "id", "left")
    classes = classes.select("label", "h1", "h2", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    rows = given.where(fits).select("vec_id", "label", *key).join(classes, ["label", "h1", "h2"]).select("vec_id", "n_links", "component_id")
    others = given.where(~fits).select("vec_id", F.lit(0).cast("bigint"), "vec_id")
    return rows.union(others).withColumn("kept", F.col("vec_id") == F.col("component_id"))

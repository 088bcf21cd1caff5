"""Building blocks on small frames: row index, batches, dedupe, graph, quantiles."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cratedig.functions.ids import is_source_id
from cratedig.operators.catalog import artist_profile
from cratedig.operators.dedupe import dedupe_first
from cratedig.operators.graph import reachable
from cratedig.operators.index import batches_from_end, with_row_index


def test_row_index_is_dense_and_ordered(spark):
    seqs = random.Random(7).sample(range(100000), 3000)
    df = spark.createDataFrame([(s,) for s in seqs], "seq bigint").repartition(5)
    indexed, total = with_row_index(df, [F.col("seq").asc()], "i")
    got = sorted((r["i"], r["seq"]) for r in indexed.collect())
    assert total == 3000
    assert got == list(enumerate(sorted(seqs)))


def test_batches_from_end(spark):
    df = spark.createDataFrame([(i, str(i)) for i in range(1, 46)], "rank bigint, id string")
    batches = batches_from_end(df.withColumn("i", F.col("rank") - 1), "i", 45, "id", 20)
    got = {r["batch_no"]: r["ids"] for r in batches.collect()}
    assert got == {
        0: [str(i) for i in range(45, 25, -1)],
        1: [str(i) for i in range(25, 5, -1)],
        2: [str(i) for i in range(5, 0, -1)],
    }


def test_dedupe_first_is_idempotent_and_ignores_partitioning(spark):
    rows = [(k % 13, s, f"v{s}") for s, k in enumerate(random.Random(3).choices(range(40), k=500))]
    df = spark.createDataFrame(rows, "id int, seq int, v string")
    once = dedupe_first(df, ["id"])
    twice = dedupe_first(once, ["id"])
    other = dedupe_first(df.repartition(7, "v"), ["id"])
    expected = {}
    for k, s, v in rows:
        if k not in expected or s < expected[k][0]:
            expected[k] = (s, v)
    for frame in (once, twice, other):
        assert {r["id"]: (r["seq"], r["v"]) for r in frame.collect()} == expected


def test_reachable_on_a_cycle(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("e", "a"), ("d", "d")], "src string, dst string")
    seeds = spark.createDataFrame([("a",)], "id string")
    got = {r["id"]: r["hops"] for r in reachable(edges, seeds).collect()}
    assert got == {"a": 0, "b": 1, "c": 2, "d": 3}
    assert {r["id"] for r in reachable(edges, seeds, max_hops=1).collect()} == {"a", "b"}


def _brute_quantile(values, p):
    v = sorted(values)
    pos = p * (len(v) - 1)
    lo = int(pos)
    hi = min(lo + 1, len(v) - 1)
    return v[lo] + (v[hi] - v[lo]) * (pos - lo)


def test_no_batch_is_left_out(spark):
    """More batches than a fetch run of 13,050 requests once took."""
    batches = batches_from_end(spark.range(14_000).withColumn("i", F.col("id")), "i", 14_000, "id", 1)
    assert batches.count() == 14_000 and batches.agg(F.min("ids"), F.max("ids")).first() == ([0], [13_999])


def test_id_with_a_line_break_is_no_source_id(spark):
    ids = spark.createDataFrame([("A" * 22,), ("A" * 22 + "\n",)], "id string")
    assert [r[0] for r in ids.select(is_source_id(F.col("id"))).collect()] == [True, False]

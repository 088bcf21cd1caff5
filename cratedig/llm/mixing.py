"""Mix document sources to target weights by Pareto order sampling.

Every source gets a target in words. A target above the source's size first gives each of its
documents one whole copy for certain. What is left of the target is drawn by order sampling:
documents are ranked by random odds over inclusion odds, and the lowest ranks are taken until
their words fill the rest, so the sample has a fixed size in words. A document that matters
less (``preference`` below 1) has lower inclusion odds and is drawn less often.

The ranks of a source are never gathered in one task. Words are summed by rank interval, the
interval in which the target falls is found from these sums, and only its documents are sorted.
The plan that comes out has one row a source, so that documents are chosen without moving texts.

Rows that agree in all of doc_id and text have the same rank and share one fate. A null text
has no words. Null is a source like any other and comes last. Nothing is drawn from an empty table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cratedig.session import written

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
#: Rank intervals whose words are summed for each source.
INTERVALS = 4096


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def length_preference(size: Column) -> Column:
    """Preference for documents with context: about a half at 50 words, near 1 for long ones."""
    return (size + 1) / (size + 50)


def draw_rank(size: Column, preference=length_preference, seed: int = 17) -> Column:
    """Random odds over inclusion odds as a number from 0 to 1, of the same order.

    With u uniform and preference w the ratio is r = u / (1 - u) / w, and this is r / (1 + r).
    The inclusion odds of a document are w times those of its source, which don't change the
    order within the source.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), 11)
    u = (bits + 0.5) / float(2**53)
    return u / (u + preference(size) * (1 - u))


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, max_repeats: float) -> DataFrame:
    """Target words for each row of ``sizes`` (source, source_size).

    The sources, in code point order and null last, take ``weights`` in turn. They share
    ``total_share`` times all words by weight; no target exceeds ``max_repeats`` times its
    source's size, and what that leaves is shared by the others. With the sources sorted by
    size over weight, those up to some place are full and the rest get one amount for each unit
    of weight; the first place at which that amount fits is the right one.
    """
    turn = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
    weighed = weighed.withColumn("_full", F.col("source_size") * float(max_repeats))
    by_room = W.orderBy(F.col("_full") / F.col("_weight"), F.col("source").asc_nulls_last())
    before, after = by_room.rowsBetween(W.unboundedPreceding, -1), by_room.rowsBetween(0, W.unboundedFollowing)
    budget = F.sum("source_size").over(W.partitionBy()) * float(total_share)
    unit = (budget - F.coalesce(F.sum("_full").over(before), F.lit(0.0))) / F.sum("_weight").over(after)
    fits = weighed.withColumn("_unit", unit).withColumn("_fits", F.when(F.col("_unit") * F.col("_weight") <= F.col("_full"), F.col("_unit")))
    level = F.first("_fits", ignorenulls=True).over(by_room.rowsBetween(W.unboundedPreceding, W.unboundedFollowing))
    target = F.least(F.col("_full"), F.coalesce(level * F.col("_weight"), F.col("_full")))
    return fits.select("source", "source_size", target.alias("target"))


def mix_plan(
    sized: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = 1.5, max_repeats: float = 2.0
) -> DataFrame:
    """One row for each source: source_size, target, whole copies, and which ranks get one more.

    ``sized`` has source, size and rank of each document. Documents with a rank up to
    ``last_rank`` are drawn; one more, ``closing_rank``, is added where that brings the words
    nearer to the target.
    """
    interval = F.least(F.floor(F.col("rank") * INTERVALS), F.lit(INTERVALS - 1))
    sums = written(sized.groupBy("source", interval.alias("interval")).agg(F.sum("size").alias("words")), "mix-intervals")
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, total_share, max_repeats)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = written(
        targets.withColumn("whole", whole.cast("int")).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")),
        "mix-targets",
    )

    def of_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        right = right.withColumnRenamed("source", "_source")
        return left.join(right, left["source"].eqNullSafe(right["_source"]), how).drop("_source")

    so_far = F.sum("words").over(W.partitionBy("source").orderBy("interval"))
    split = (
        of_source(sums.withColumn("before", so_far - F.col("words")), targets.select("source", "rest"))
        .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
        .select("source", F.col("interval").alias("split_at"), "before", "rest")
    )
    within = of_source(sized, split).where(interval == F.col("split_at"))
    drawn = F.col("before") + F.sum("size").over(W.partitionBy("source").orderBy("rank"))  # equal ranks count together
    last = (
        within.withColumn("drawn", drawn)
        .groupBy("source", "split_at", "before", "rest")
        .agg(
            F.max(F.when(F.col("drawn") <= F.col("rest"), F.struct("rank", "drawn"))).alias("last"),
        )
        .select(
            "source",
            F.coalesce(F.col("last.rank"), F.col("split_at") / INTERVALS).alias("last_rank"),
            (F.col("rest") - F.coalesce(F.col("last.drawn"), F.col("before"))).alias("gap"),
        )
    )
    last = written(last, "mix-last")
    off = F.abs(F.col("gap") - F.col("size"))
    closing = (
        of_source(sized, last)
        .where((F.col("rank") > F.col("last_rank")) & (off < F.col("gap")))
        .groupBy("source")
        .agg(F.min(F.struct(off.alias("off"), "rank"))["rank"].alias("closing_rank"))
    )
    return of_source(of_source(targets.drop("rest"), last.select("source", "last_rank"), "left"), closing, "left")


def sized_documents(docs: DataFrame) -> DataFrame:
    """doc_id, source, size in words and rank of each document."""
    size = word_count(F.col("text"))
    return docs.select("doc_id", "source", size.alias("size"), draw_rank(size).alias("rank"))


def with_copies(ranked: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan of its source and ``copies``, the number of times the mix takes it, to each row with source and rank."""
    plan = plan.withColumnRenamed("source", "_source")
    drawn = F.coalesce((F.col("rank") <= F.col("last_rank")) | (F.col("rank") == F.col("closing_rank")), F.col("rank") <= F.col("last_rank"), F.lit(False))
    return (
        ranked.join(plan, ranked["source"].eqNullSafe(plan["_source"]), "left")
        .drop("_source")
        .withColumn("copies", F.col("whole") + drawn.cast("int"))
    )


def mix_report(docs: DataFrame) -> DataFrame:
    """For each document its size, its source's size and target, and the words that the mix takes from it."""
    sized = written(sized_documents(docs), "mix-sizes")
    mixed = with_copies(sized, written(mix_plan(sized), "mix-plan"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it."""
    sized = written(sized_documents(docs), "mix-sizes")
    plan = written(mix_plan(sized), "mix-plan")
    keys = docs.select("source", draw_rank(word_count(F.col("text"))).alias("rank"), F.struct(*[docs[c] for c in docs.columns]).alias("_row"))
    taken = with_copies(keys, plan).where(F.col("copies") > 0)
    return taken.select("_row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("_row.*")

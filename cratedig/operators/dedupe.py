"""Order-aware deduplication: first landed row per key, best edition per title group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratedig.functions.text import casefold
from cratedig.operators.index import with_row_index


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


VALID = "_ok"  # row flag set by the landing loaders: false for rows that do not type


def dedupe_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column] = ("seq",), valid: str | None = None
) -> DataFrame:
    """Keep the first whole row per key, "first" meaning smallest ``order_by``.

    ``row_number() = 1`` over a window is planned as a top-1 group limit that runs
    on each map partition before the shuffle as well as after it, so a key that
    lands many times costs no more than one row per partition in the exchange.

    With ``valid``, only rows whose flag is true compete: they sort ahead of the
    others, and a key whose winner is invalid has no valid row at all. Folding
    the flag into the window, instead of filtering first, keeps the typing work
    after the scan's exchange, where it runs on all cores.
    """
    order = _cols(order_by)
    if valid:
        order = [F.col(valid).desc()] + order
    w = Window.partitionBy(*keys).orderBy(*order)
    first = df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    if valid:
        first = first.where(F.col(valid)).drop(valid)
    return first


def first_in_versions(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """The first row per key in each of two versions of a table, found in one pass.

    The flags ``_old`` and ``_new`` say which versions a row of ``df`` belongs to, and in the result,
    in which of them it is its key's first row: mostly both, so that a row stands once. Each map
    task sends one row per key and version, however often a key lands.
    """
    cells = [c for c in df.columns if c not in (*keys, *order_by, "_old", "_new")]
    row = F.struct(*order_by, *cells)
    firsts = df.groupBy(*keys).agg(F.min(F.when(F.col("_old"), row)).alias("_o"), F.min(F.when(F.col("_new"), row)).alias("_n"))

    def version(name: str, old: bool, new: bool) -> Column:
        return F.struct(F.col(name).alias("_row"), F.lit(old).alias("_old"), F.lit(new).alias("_new"))

    apart = F.array(version("_o", True, False), version("_n", False, True))
    versions = F.when(F.col("_o").eqNullSafe(F.col("_n")), F.array(version("_n", True, True))).otherwise(apart)
    return firsts.select(*keys, F.inline(versions)).where("_row is not null").select(*keys, "_row.*", "_old", "_new")


def market_count(markets: Column | str = "markets") -> Column:
    m = F.col(markets) if isinstance(markets, str) else markets
    return F.coalesce(F.size(m), F.lit(0))


# A title group: case-folded name, ordered artist list and track count; nulls match nulls.
TITLE_GROUP = ("_fold", "artists", "total_tracks")


def _fold() -> Column:
    return casefold(F.col("name")).alias("_fold")


def _group_winners(narrow: DataFrame, order_by: str) -> DataFrame:
    """The row of each title group sold in the most markets, ties to the smaller ``order_by``.

    ``row_number() = 1`` is planned as a top-1 group limit before the shuffle as
    well, so a title group with very many editions sends one row per partition.
    """
    w = Window.partitionBy(*TITLE_GROUP).orderBy(F.col("n_markets").desc(), F.col(order_by).asc())
    return narrow.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def chosen_editions(albums: DataFrame, order_by: str = "seq") -> DataFrame:
    """One edition per title group, with its ``n_markets``.

    Albums with no markets are dropped. A title group is (full Unicode case fold of
    ``name``, ``artists`` as an ordered list, ``total_tracks``), nulls matching
    nulls. Each group keeps its row sold in the most markets, ties going to the
    smaller ``order_by``. Full rows pass one window, so the albums are read and
    typed once.
    """
    available = albums.withColumn("n_markets", market_count("markets")).where("n_markets > 0")
    return _group_winners(available.select("*", _fold()), order_by).drop("_fold")


def chosen_in_versions(albums: DataFrame) -> DataFrame:
    """The chosen editions of two versions of the albums, told apart by the flags ``_old`` and ``_new``."""
    available = albums.withColumn("_fewest", -market_count("markets")).where("_fewest < 0")
    return first_in_versions(available.select("*", _fold()), TITLE_GROUP, ["_fewest", "seq"]).drop("_fold", "_fewest")


def best_edition(albums: DataFrame, order_by: str = "seq") -> DataFrame:
    """The chosen editions with a 1-based ``rank`` over all of them: most markets first, then ``order_by``."""
    order = [F.col("n_markets").desc(), F.col(order_by).asc()]
    return with_row_index(chosen_editions(albums, order_by), order, "rank", start=1)[0]


def edition_groups(albums: DataFrame, order_by: str = "seq") -> DataFrame:
    """Every album row with the edition its title group kept, to review what was dropped.

    Columns ``kept_id, id, <order_by>, name, artists, total_tracks, n_markets,
    status``. ``status`` is ``kept`` for the group's chosen edition, ``dropped``
    for another edition sold somewhere, and ``unsold`` for a row without markets
    (never chosen). ``kept_id`` is null for a group none of whose editions is
    sold. Groups and the choice are those of ``best_edition``.

    The winners (one narrow row per group) are joined back to every edition on
    the group key with null-safe equality; a group with very many editions is a
    skewed key on the many side only, which adaptive execution splits.
    """
    editions = albums.select(
        "id", order_by, "name", "artists", "total_tracks", market_count("markets").alias("n_markets"), _fold()
    )
    winners = _group_winners(editions.where("n_markets > 0"), order_by).select(
        F.col("id").alias("kept_id"), *[F.col(c).alias(f"_w{c}") for c in TITLE_GROUP]
    )
    on = [editions[c].eqNullSafe(winners[f"_w{c}"]) for c in TITLE_GROUP]
    status = (
        F.when(F.col("n_markets") == 0, F.lit("unsold"))
        .when(F.col("id") == F.col("kept_id"), F.lit("kept"))
        .otherwise(F.lit("dropped"))
    )
    return editions.join(winners, on, "left").select(
        "kept_id", "id", order_by, "name", "artists", "total_tracks", "n_markets", status.alias("status")
    )

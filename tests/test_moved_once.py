"""Jobs on large landing tables move and store each row no more often than they need."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from cratedig.operators import catalog as ops
from cratedig.operators.dedupe import first_in_versions
from cratedig.schemas import FEATURE_COLUMNS, SONG_COLUMNS, landing_ddl
from cratedig.sources.imports import collector_rows
from cratedig.sources.landing import typed_landing
from tests.landing import LANDED, sid


def shuffles(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"Exchange (?:hash|range|single|round)\w*", plan)


def first_rows(spark, songs: dict[str, int], features: dict[str, int]):
    """Made-up first rows at the given positions; names and tempos tell the positions."""
    song = [(seq, LANDED, sid(i), f"name {seq}", None, "[]", "1", "0", "1", "1") for i, seq in songs.items()]
    feature = [(seq, LANDED, sid(i), *["1"] * (len(FEATURE_COLUMNS) - 2), str(seq), "4") for i, seq in features.items()]
    tables = [typed_landing(spark.createDataFrame(rows, landing_ddl(table)), table) for rows, table in ((song, "song_rows"), (feature, "feature_rows"))]
    return ops.songs_with_features(ops.filter_songs(tables[0]), ops.first_features(tables[1]))


def test_songs_and_features_share_one_table(spark):
    both = first_rows(spark, {"a": 1, "b": 2}, {"a": 3, "c": 4})
    assert len(shuffles(both)) == 2
    assert {r.id for r in ops.songs_of(both).collect()} == {sid("a"), sid("b")}
    merged = ops.merged_of(both)
    assert [(r.id, r.name, r.tempo) for r in merged.collect()] == [(sid("a"), "name 1", 3.0)]
    assert merged.columns == [*SONG_COLUMNS, *FEATURE_COLUMNS]


def test_later_rows_join_what_waits_and_replace_larger_positions(spark):
    before = first_rows(spark, {"a": 5, "b": 2, "d": 1}, {"a": 3, "c": 4})
    later = first_rows(spark, {"a": 1, "c": 6}, {"a": 9, "b": 7})
    after = ops.with_later_rows(spark.createDataFrame(before.collect(), before.schema), spark.createDataFrame(later.collect(), later.schema))
    assert len(shuffles(after)) == 1
    merged = ops.merged_of(after).collect()
    assert {(r.id, r.name, r.tempo) for r in merged} == {(sid("a"), "name 1", 3.0), (sid("b"), "name 2", 7.0), (sid("c"), "name 6", 4.0)}


def test_both_versions_in_one_pass(spark):
    rows = [("a", 1, "x", True), ("a", 2, "y", True), ("b", 3, "late", False), ("b", 4, "early", True), ("c", 5, None, False)]
    df = spark.createDataFrame(rows, "id string, seq int, v string, _old boolean").withColumn("_new", F.lit(True))
    firsts = first_in_versions(df, ["id"], ["seq"])
    assert len(shuffles(firsts)) == 1
    assert {tuple(r) for r in firsts.collect()} == {
        ("a", 1, "x", True, True), ("b", 4, "early", True, False), ("b", 3, "late", False, True), ("c", 5, None, False, True),
    }


def test_imported_rows_stay_where_they_were_read(spark, tmp_path):
    (tmp_path / "run.csv").write_text(f"id,name\n{sid('a')},Ann\n")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        rows = collector_rows(spark, str(tmp_path / "run.csv"), "artist_rows")
        assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()
        assert [(r.seq, r.name) for r in rows.collect()] == [(1, "Ann")]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

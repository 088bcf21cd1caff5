"""File sinks: CSV exports survive awkward text; landing appends use the landing cell format."""

from __future__ import annotations

from cratedig.sources.files import append_landing, export_csv, read_csv
from cratedig.sources.landing import load_rows


def test_export_round_trip_keeps_awkward_text(spark, tmp_path):
    # made-up names with a doubled quote, a comma, a line break, edge spaces and 'NA'
    names = ['say "hi", twice', "line\nbreak", "  spaced  ", "NA", None]
    df = spark.createDataFrame([(i, n, ["a", "b"]) for i, n in enumerate(names)], "k int, name string, tags array<string>")
    path = str(tmp_path / "export")
    export_csv(df, path)
    back = read_csv(spark, path, "k int, name string, tags string").orderBy("k").collect()
    assert [r["name"] for r in back] == names
    assert back[0]["tags"] == '["a","b"]'
    export_csv(df.limit(1), path)
    assert read_csv(spark, path, "k int, name string, tags string").count() == 1


def test_append_landing_rows_load_back(spark, tmp_path):
    rows = spark.createDataFrame(
        [(1, "A".ljust(22, "0"), "name", "B".ljust(22, "0"), ["C".ljust(22, "0")], 1000, True, 1, 2)],
        "seq bigint, id string, name string, album string, artists array<string>, duration_ms bigint, "
        "explicit boolean, disc_number int, track_number int",
    ).selectExpr("seq", "timestamp'2026-03-01 00:00:00' as landed_at", "*").drop("seq").selectExpr("1L as seq", "*")
    path = str(tmp_path / "song_rows")
    append_landing(rows, path)
    append_landing(rows.selectExpr("2L as seq", *[c for c in rows.columns if c != "seq"]), path)
    raw = spark.read.parquet(path)
    assert raw.where("explicit = '1'").count() == 2
    loaded = load_rows(raw.select("seq", "landed_at", "id", "name", "album", "artists", "duration_ms", "explicit", "disc_number", "track_number"), "song_rows")
    got = sorted((r["seq"], r["explicit"], r["artists"]) for r in loaded.collect())
    assert got == [(1, True, ["C".ljust(22, "0")]), (2, True, ["C".ljust(22, "0")])]

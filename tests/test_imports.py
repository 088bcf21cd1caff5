"""Landing tables from CSV files that Python's own writer made. All cells are made up."""

from __future__ import annotations

import csv
import random

from cratedig.plans.catalog import filter_artists
from cratedig.schemas import LANDING_LAYOUTS
from cratedig.sources.imports import import_landing_files
from tests.landing import sid

CELLS = [
    "", "plain", " outer  spaces ", "\ttab\t", "NA", "null", "NULL", "nan", '"', '""', 'say "hi", then', "a,b", "back\\slash", "\\", '\\"', "two\nlines",
    "windows\r\nbreak", "lone\rreturn", "\n", "ß ẞ ı 東京 😀", "#no comment", "'single'", "1234.0", '["a","b"]', "end,", "x" * 5000,
]


def write_files(folder, table, rows, files):
    names = [name for name, _ in LANDING_LAYOUTS[table]]
    (folder / table).mkdir(parents=True)
    size = len(rows) // files + 1
    for i in range(files):
        with open(folder / table / f"run-{i:03}.csv", "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file, lineterminator="\n")
            writer.writerow(names)
            writer.writerows(rows[i * size : (i + 1) * size])
            if i == 1:
                writer.writerow(names)  # another run began
    return str(folder / table)


def test_every_cell_comes_back(spark, tmp_path):
    draw = random.Random(6)
    tables = {}
    for table, layout in LANDING_LAYOUTS.items():
        rows = [[f"{i}"] + [draw.choice(CELLS) for _ in layout[1:]] for i in range(200)]
        tables[table] = rows + rows[:5] + [["cut off"]]  # repeated rows, and one that a stopped run left
    paths = {table: write_files(tmp_path / "files", table, rows, files=7) for table, rows in tables.items()}
    got = import_landing_files(spark, paths, str(tmp_path / "landing")).collect()
    for table, rows in tables.items():
        width = len(LANDING_LAYOUTS[table])
        expected = [(i, [c or None for c in row] + [None] * (width - len(row))) for i, row in enumerate(rows, 1)]
        assert sorted((r.pos, r.cells) for r in got if r.table == table) == expected


def test_jobs_start_from_imported_files(spark, tmp_path):
    rows = [[sid("a"), "Ann", "5000", '["pop"]', "[]"], [sid("b"), "Bob, the second", "12.0", "[]", "[]"], [sid("a"), "later", "1", "[]", "[]"]]
    path = write_files(tmp_path / "files", "artist_rows", rows, files=2)
    import_landing_files(spark, {"artist_rows": path}, str(tmp_path / "landing"))
    assert [(r.id, r.name, r.seq) for r in filter_artists(spark, str(tmp_path / "landing")).collect()] == [(sid("a"), "Ann", 1)]


def test_no_rows(spark, tmp_path):
    path = write_files(tmp_path / "files", "song_rows", [], files=2)
    assert import_landing_files(spark, {"song_rows": path}).count() == 0

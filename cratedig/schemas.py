"""Column layouts of the landing tables and of the typed catalogue tables."""

from __future__ import annotations

# The ten audio measures profiled per album, artist and genre, in output order.
MEASURES = (
    "duration_ms",
    "danceability",
    "energy",
    "loudness",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
)

# Quantile fractions of a profile and the suffixes of their wide columns.
QUANTILES = (0.0, 0.25, 0.5, 0.75, 1.0)
QUANTILE_SUFFIXES = ("0", "25", "50", "75", "100")

# Cell kinds of the text landing tables: how each column is typed on load.
#   id     -- 22 characters of [A-Za-z0-9_-], required
#   ref    -- same shape as id, may be empty
#   text   -- copied as is
#   bigint / int -- integer part of a decimal number
#   double -- decimal or exponent text
#   bool   -- '1' or '0'
#   list   -- JSON (or single-quoted) array of strings
LANDING_LAYOUTS = {
    "artist_rows": (
        ("id", "id"),
        ("name", "text"),
        ("followers", "bigint"),
        ("genres", "list"),
        ("related_artists", "list"),
    ),
    "album_rows": (
        ("id", "id"),
        ("name", "text"),
        ("artists", "list"),
        ("type", "text"),
        ("release_date", "text"),
        ("total_tracks", "int"),
        ("markets", "list"),
    ),
    "song_rows": (
        ("id", "id"),
        ("name", "text"),
        ("album", "ref"),
        ("artists", "list"),
        ("duration_ms", "bigint"),
        ("explicit", "bool"),
        ("disc_number", "int"),
        ("track_number", "int"),
    ),
    "feature_rows": (
        ("id", "id"),
        ("danceability", "double"),
        ("energy", "double"),
        ("key", "int"),
        ("loudness", "double"),
        ("mode", "int"),
        ("speechiness", "double"),
        ("acousticness", "double"),
        ("instrumentalness", "double"),
        ("liveness", "double"),
        ("valence", "double"),
        ("tempo", "double"),
        ("time_signature", "int"),
    ),
}

SONG_COLUMNS = tuple(c for c, _ in LANDING_LAYOUTS["song_rows"])
FEATURE_COLUMNS = tuple(c for c, _ in LANDING_LAYOUTS["feature_rows"] if c != "id")
ARTIST_COLUMNS = tuple(c for c, _ in LANDING_LAYOUTS["artist_rows"])
ALBUM_COLUMNS = tuple(c for c, _ in LANDING_LAYOUTS["album_rows"])

# Text landing schema (what the collector appends): seq, landed_at, then text cells.
def landing_ddl(table: str) -> str:
    cells = ", ".join(f"`{c}` string" for c, _ in LANDING_LAYOUTS[table])
    return f"seq bigint, landed_at timestamp, {cells}"


API_RESPONSES_DDL = (
    "seq bigint, landed_at timestamp, kind string, status int, "
    "request struct<id:string, name:string, followers:struct<total:bigint>, genres:array<string>, "
    "offset:int, ids:array<string>>, body string"
)

LANDING_TABLES = tuple(LANDING_LAYOUTS) + ("api_responses",)

"""Landing rows from API responses: what the collector appends to its raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType

from cratedig.operators import ingest
from cratedig.operators.dedupe import dedupe_first
from cratedig.schemas import API_RESPONSES_DDL, LANDING_LAYOUTS
from cratedig.sources.files import landing_cells

FLATTEN = {
    "artist_rows": ingest.flatten_artists,
    "album_rows": ingest.flatten_albums,
    "song_rows": ingest.flatten_songs,
    "feature_rows": ingest.flatten_features,
}
#: Bits of a landing position below the response's ``seq``: 8 for the album in a batch (at most
#: 20 albums), 16 for the entry in its list (at most 50 entries).
ALBUM_BITS, ENTRY_BITS = 8, 16


def landing_rows(responses: DataFrame, table: str) -> DataFrame:
    """The rows that responses add to a landing table, in landing format.

    ``seq`` is unique and follows the response, the album within it and the entry within the
    album. It depends on the response alone, so landing a response again gives the same rows.
    Nothing is shuffled, and a stream of responses will do as well.
    """
    stamped = responses.withColumn("seq", F.struct("seq", "landed_at"))  # passes through with each row
    rows = FLATTEN[table](stamped)
    album, entry = (F.col(c).cast("bigint") if c in rows.columns else F.lit(0) for c in ("album_pos", "pos"))
    seq = F.shiftleft(F.shiftleft(F.col("seq.seq"), ALBUM_BITS) + album, ENTRY_BITS) + entry
    cells = [name for name, _ in LANDING_LAYOUTS[table]]
    return landing_cells(rows.select(seq.alias("seq"), F.col("seq.landed_at").alias("landed_at"), *cells))


def collected_rows(landed: DataFrame, table: str) -> DataFrame:
    """Landing rows that came from responses, as the rows that were flattened from them.

    The reverse of ``landing_rows``: typed columns as in the responses, ``seq`` of the response, and the
    places of the album and the entry within it.
    """
    wanted = FLATTEN[table](landed.sparkSession.createDataFrame([], API_RESPONSES_DDL)).schema
    places = {
        "seq": response_seq(),
        "album_pos": F.shiftright("seq", ENTRY_BITS).bitwiseAND((1 << ALBUM_BITS) - 1),
        "pos": F.col("seq").bitwiseAND((1 << ENTRY_BITS) - 1),
    }

    def column(field):
        cell, kind = places.get(field.name, F.col(field.name)), field.dataType
        if isinstance(kind, ArrayType):
            return F.from_json(cell, kind)
        return cell == "1" if isinstance(kind, BooleanType) else cell.cast(kind)

    return landed.select(*[column(field).alias(field.name) for field in wanted])


def response_seq(seq: str = "seq"):
    """The ``seq`` of the response that a landing row came from."""
    return F.shiftright(F.col(seq), ALBUM_BITS + ENTRY_BITS)


def unlanded(responses: DataFrame, loaded: DataFrame, table: str) -> DataFrame:
    """Per id that responses carried and ``loaded`` lacks, the first row collected, in landing format."""
    collected = landing_rows(responses, table).where(F.col("id").isNotNull())
    return dedupe_first(collected, ["id"]).join(loaded.select("id"), "id", "left_anti").select(*collected.columns)

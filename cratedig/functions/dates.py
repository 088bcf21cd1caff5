"""Release dates: year, year-month or full dates to a calendar date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dates outside this range are treated as unknown (they do not fit a
# nanosecond timestamp, which is how the catalogue has always stored them).
EARLIEST = "1677-09-22"
LATEST = "2262-04-11"


def release_date(col: Column | str) -> Column:
    """'yyyy' -> yyyy-01-01, 'yyyy-MM' -> first of month, 'yyyy-MM-dd' -> that day.

    Any other text, an impossible day, year 0000 or a date outside
    1677-09-22..2262-04-11 gives null.
    """
    c = F.col(col) if isinstance(col, str) else col
    full = (
        F.when(c.rlike(r"^[0-9]{4}$"), F.concat(c, F.lit("-01-01")))
        .when(c.rlike(r"^[0-9]{4}-[0-9]{2}$"), F.concat(c, F.lit("-01")))
        .when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), c)
    )
    parsed = F.try_to_date(full, "yyyy-MM-dd")
    in_range = parsed.between(F.lit(EARLIEST).cast("date"), F.lit(LATEST).cast("date"))
    return F.when(in_range, parsed)

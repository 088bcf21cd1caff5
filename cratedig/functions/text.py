"""Unicode case folding for match keys.

Spark has no full case folding: ``lower`` keeps 'ß', and ``lower(upper(x))``
breaks 'ẞ' and dotless 'ı'. The fold runs as an Arrow-batched pandas UDF on one
column, which is the only Python stage of the album job.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def _casefold(names: pd.Series) -> pd.Series:
    return names.str.casefold()


def casefold(col: Column | str) -> Column:
    """Full Unicode case folding ('Straße' and 'STRASSE' both give 'strasse')."""
    c = F.col(col) if isinstance(col, str) else col
    return _casefold(c)

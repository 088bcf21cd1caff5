"""Column expressions shared by the jobs; each is a plain ``Column -> Column`` helper."""

from cratedig.functions.cells import bool_cell, double_cell, integer_cell, list_cell
from cratedig.functions.dates import release_date
from cratedig.functions.ids import ID_PATTERN, genre_id, is_source_id, uuid_from_id
from cratedig.functions.text import casefold

__all__ = [
    "ID_PATTERN",
    "bool_cell",
    "casefold",
    "double_cell",
    "genre_id",
    "integer_cell",
    "is_source_id",
    "list_cell",
    "release_date",
    "uuid_from_id",
]

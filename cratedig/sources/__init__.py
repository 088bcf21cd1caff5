"""Readers of the landing tables and writers of catalogue tables and exports."""

from cratedig.sources.landing import (
    load_rows,
    read_api_responses,
    read_landing,
    reject_rows,
    typed_landing,
)

__all__ = ["load_rows", "read_api_responses", "read_landing", "reject_rows", "typed_landing"]

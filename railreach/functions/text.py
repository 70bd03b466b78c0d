"""String cleaning, normalization and value mapping."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Mapping
from functools import cache
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from railreach.functions import ColumnOrName, as_column

WHITESPACE = " \t\r\n"
UIC_LENGTH = 8

# Unicode blocks containing accented Latin, Greek and Cyrillic letters.
_ACCENTED_UNICODE_RANGES = (range(0x00C0, 0x0500), range(0x1E00, 0x2000))


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_non_empty(text: ColumnOrName) -> Column:
    """Check that a string is neither null nor empty."""
    return F.coalesce(text, F.lit("")) != ""


def folded(text: ColumnOrName) -> Column:
    """Normalize a name for matching: `Côte-d'Or` becomes `COTE D OR`."""
    accented, unaccented = _build_accent_table()
    translated = F.translate(F.upper(text), accented + "-'\t\r\n", unaccented + " " * 5)
    return F.trim(
        F.regexp_replace(F.regexp_replace(translated, r"\p{Mn}", ""), " {2,}", " ")
    )


def extract_or_null(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first regex match, or null if there is no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0)


def map_values(
    text: ColumnOrName, mapping: Mapping[str, object], value_type: str = "string"
) -> Column:
    """Look up a string in a constant mapping, returning null for missing keys."""
    lookup_map = F.from_json(F.lit(json.dumps(mapping)), f"map<string, {value_type}>")
    return F.try_element_at(lookup_map, as_column(text))


def uic_code(text: ColumnOrName) -> Column:
    """Zero-pad a UIC station code to eight characters without truncating it; null if empty.

    Restores the leading zeros that spreadsheets drop and removes the `.0` suffix that they append.
    """
    code = F.regexp_replace(trim_whitespace(text), r"\.0\z", "")
    length = F.length(code)
    return F.when(length > 0, F.lpad(code, F.greatest(length, F.lit(UIC_LENGTH)), "0"))


def embedded_uic(identifier: ColumnOrName) -> Column:
    """Extract the UIC station code (the first eight consecutive digits) from a timetable id."""
    return extract_or_null(identifier, f"([0-9]{{{UIC_LENGTH}}})")


@cache
def _build_accent_table() -> tuple[str, str]:
    """Return accented uppercase letters and their unaccented equivalents as aligned strings."""
    chars = (chr(code_point) for code_point in chain(*_ACCENTED_UNICODE_RANGES))
    decomposed = {
        char: unicodedata.normalize("NFD", char) for char in chars if char.isupper()
    }
    base_chars = {char: nfd[0] for char, nfd in decomposed.items() if len(nfd) > 1}
    return "".join(base_chars), "".join(base_chars.values())

"""Standardize column names to the lake's naming convention."""

import string
import unicodedata
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps snake-cased source field names to the lake's standard column names.
STANDARD_COLUMN_NAMES = {
    "data": "obs_date",
    "data_de_referencia": "obs_date",
    "valor": "value",
}

_LATIN_CODE_POINTS = range(0xC0, 0x2200)


@cache
def _build_accent_translation() -> tuple[str, str]:
    """Return accented letters and their ASCII base letters as arguments for ``F.translate``."""
    base_chars = {
        chr(code): unicodedata.normalize("NFD", chr(code))[0]
        for code in _LATIN_CODE_POINTS
    }
    ascii_map = {
        char: base for char, base in base_chars.items() if base in string.ascii_letters
    }
    return "".join(ascii_map), "".join(ascii_map.values())


def snake_case(name: Column) -> Column:
    """Convert a name to ASCII snake case, e.g. ``dataFim`` to ``data_fim``."""
    unaccented = F.regexp_replace(
        F.translate(name, *_build_accent_translation()), r"\p{M}", ""
    )
    words = F.regexp_replace(unaccented, r"(?<=[a-z])(?=[A-Z])|[^A-Za-z0-9]+", "_")
    return F.btrim(
        F.translate(words, string.ascii_uppercase, string.ascii_lowercase), F.lit("_")
    )


def standardize_column_names(
    names: Column, renames: Mapping[str, str] = STANDARD_COLUMN_NAMES
) -> Column:
    """Standardize an array of column names. Names that end up empty become ``col_<position>``."""

    def resolve_name(name: Column, index: Column) -> Column:
        resolved = F.when(
            name == "", F.concat(F.lit("col_"), (index + 1).cast("string"))
        )
        for old, new in renames.items():
            resolved = resolved.when(name == old, new)
        return resolved.otherwise(name)

    return F.transform(F.transform(names, snake_case), resolve_name)

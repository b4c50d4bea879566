"""Helpers for normalizing titles and names and splitting delimited strings."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode space separators (category Zs). Excludes tabs and line breaks.
SPACE_SEPARATORS = "".join(
    map(chr, (0x0020, 0x00A0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000))
)

# Placeholders that the film service returns for missing values.
PLACEHOLDERS = ("N/A", "")


def without_dots(text: Column | str) -> Column:
    return F.replace(text, F.lit("."))


def trim_spaces(text: Column | str) -> Column:
    """Trim leading and trailing Unicode spaces; Spark's ``trim`` removes only ASCII spaces."""
    return F.btrim(text, F.lit(SPACE_SEPARATORS))


def clean_name(text: Column | str) -> Column:
    """Remove dots and trim spaces so that "A. Bel " matches "A Bel". Case is preserved."""
    return trim_spaces(without_dots(text))


def lower_case(text: Column | str) -> Column:
    """Lowercase each character independently. Spark's ``lower`` expands U+0130 to two characters and applies the final sigma rule."""
    return F.lower(
        F.replace(F.replace(text, F.lit("İ"), F.lit("i")), F.lit("Σ"), F.lit("σ"))
    )


def title_key(title: Column | str) -> Column:
    """Normalize a title into a join key that ignores dots, surrounding spaces and case."""
    return lower_case(clean_name(title))


def split_list(text: Column | str, separator: str = ",") -> Column:
    """Split on a literal separator, keeping empty elements. Null input returns null."""
    return F.split(text, re.escape(separator))


def is_placeholder(column: str) -> Column:
    return F.col(column).isin(*PLACEHOLDERS)

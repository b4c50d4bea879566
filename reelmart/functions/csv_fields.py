"""Strict CSV line parsing with a per-row separator.

``from_csv`` requires a fixed separator and silently repairs malformed quoting, which we need to report.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATORS = (",", ";", "\t", "|")

# Matches a separator (placeholder @) and a quoted or unquoted field, anchored to the end of the previous match.
_FIELD_PATTERN = r'\G@("(?:[^"]++|"")*+"|[^"@]*+)'


def split_fields(line: Column, separator: Column) -> Column:
    """Split an RFC 4180 line into unquoted fields. Return null for malformed quoting or a null separator."""
    escaped_sep = F.concat(F.lit("\\"), separator)
    fields = F.regexp_extract_all(
        F.concat(separator, line),
        F.replace(F.lit(_FIELD_PATTERN), F.lit("@"), escaped_sep),
    )
    is_full_match = F.call_function("array_join", fields, separator) == line
    # Fast path: most lines have no quotes and do not need the field regex.
    return F.when(~line.contains('"'), F.split(line, escaped_sep)).when(
        is_full_match, F.transform(fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)

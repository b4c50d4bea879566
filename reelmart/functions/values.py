"""Parse strings into typed values, returning null for malformed or out-of-range input.

Spark's casts accept spaces, signs and partial dates, so each string must fully match a regex first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

_DECIMAL_PATTERN = r"[0-9]+(?:\.[0-9]+)?"
_YEAR_PATTERN = r"(?!0000)[0-9]{4}"

# Maps each date format to its regex and the capture group indices of year, month and day.
DATE_FORMATS = {
    "YMD": (rf"({_YEAR_PATTERN})([-/.])([0-9]{{2}})\2([0-9]{{2}})", (1, 3, 4)),
    "DMY": (rf"([0-9]{{2}})([-/.])([0-9]{{2}})\2({_YEAR_PATTERN})", (4, 3, 1)),
    "MDY": (rf"([0-9]{{2}})([-/.])([0-9]{{2}})\2({_YEAR_PATTERN})", (4, 1, 3)),
}


def _extract_full_match_group(
    text: Column | str, pattern: str, group: int = 1
) -> Column:
    """Return a capture group if ``pattern`` matches the entire string, otherwise null."""
    # Return null rather than an empty string on a mismatch: casting an empty string costs an exception per row.
    return F.get(F.regexp_extract_all(text, F.lit(rf"(?s)\A{pattern}\z"), group), 0)


def _parse_finite_double(digits: Column) -> Column:
    return F.nullif(digits.try_cast("double"), F.lit(float("inf")))


def parse_uuid(text: Column | str) -> Column:
    """Parse a hyphenated UUID and convert it to lowercase."""
    return F.lower(
        _extract_full_match_group(
            text, r"(\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12})"
        )
    )


def parse_integer(text: Column | str, data_type: str, signed: bool = False) -> Column:
    """Parse digits as the SQL type ``data_type``. If ``signed`` is set, allow a leading minus sign."""
    return _extract_full_match_group(
        text, "(-?[0-9]+)" if signed else "([0-9]+)"
    ).try_cast(data_type)


def parse_decimal(text: Column | str) -> Column:
    """Parse an unsigned decimal such as "7.3" into a double."""
    return _parse_finite_double(
        _extract_full_match_group(text, f"({_DECIMAL_PATTERN})")
    )


def parse_count(text: Column | str) -> Column:
    """Parse a count with optional thousands separators, e.g. "12,407" -> 12407."""
    return F.replace(
        _extract_full_match_group(text, "([0-9][0-9,]*)"), F.lit(",")
    ).try_cast("bigint")


def parse_dollars(text: Column | str) -> Column:
    """Parse a dollar amount, e.g. "$1,250,300" -> 1250300."""
    return parse_count(_extract_full_match_group(text, r"\$(.*)"))


def parse_minutes(text: Column | str) -> Column:
    """Parse a duration in minutes, e.g. "98 min" -> 98."""
    return _extract_full_match_group(text, "([0-9]+) min").try_cast("int")


def parse_start_year(text: Column | str) -> Column:
    """Parse the leading year, e.g. "2014" or "2014-2016" -> 2014."""
    return _extract_full_match_group(text, "([0-9]{4}).*").try_cast("int")


def parse_iso_day(text: Column | str) -> Column:
    """Parse a valid ISO date such as "2014-03-07"."""
    return _extract_full_match_group(
        text, f"({_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}})"
    ).try_cast("date")


def parse_date(text: Column | str, date_format: str) -> Column:
    """Parse a valid date in one of the ``DATE_FORMATS``, with a consistent hyphen, slash or dot separator."""
    pattern, groups = DATE_FORMATS[date_format]
    year, month, day = (
        _extract_full_match_group(text, pattern, group) for group in groups
    )
    return F.concat(year, F.lit("-"), month, F.lit("-"), day).try_cast("date")


def parse_written_day(text: Column | str) -> Column:
    """Parse a valid date with an abbreviated month name, such as "07 Mar 2014" or "7 Mar 2014"."""
    day, month, year = (
        _extract_full_match_group(
            text, f"([0-9]{{1,2}}) ([A-Za-z]{{3}}) ({_YEAR_PATTERN})", group
        )
        for group in (1, 2, 3)
    )
    month_no = F.find_in_set(month, F.lit(",".join(MONTHS)))
    return F.concat(year, F.lit("-"), month_no, F.lit("-"), day).try_cast("date")


def parse_score(text: Column | str) -> Column:
    """Parse a rating such as "7.3/10" or "64%" and normalize it to a 100-point scale."""
    points, scale = (
        _parse_finite_double(
            _extract_full_match_group(
                text, f"({_DECIMAL_PATTERN})/({_DECIMAL_PATTERN})", group
            )
        )
        for group in (1, 2)
    )
    return F.coalesce(
        F.try_divide(100 * points, scale),
        _parse_finite_double(_extract_full_match_group(text, f"({_DECIMAL_PATTERN})%")),
    )

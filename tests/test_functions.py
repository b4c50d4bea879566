"""Example-based tests for column expressions. All values, including the malformed ones, are synthetic."""

import sys
import unicodedata
from datetime import date

import pytest
from pyspark.sql import functions as F

from reelmart.functions import days, text, values
from reelmart.functions.csv_fields import split_fields
from tests.support import make_df, collect_sorted_rows


def evaluate(spark, function, inputs, data_type="string") -> dict:
    df = make_df(spark, f"value {data_type}", [(value,) for value in inputs])
    return dict(df.select("value", function(F.col("value"))).collect())


EXAMPLES = {
    text.without_dots: {"Dr. A.B.": "Dr AB", "...": "", None: None},
    text.trim_spaces: {
        " a b\u00a0\u3000": "a b",
        "\ta\n": "\ta\n",
        "a \n": "a \n",
        "\u200ba": "\u200ba",
    },
    text.clean_name: {". A. Bel .": "A Bel"},
    text.title_key: {" Dr. VALE": "dr vale", "İZ": "iz", "ΟΔΟΣ": "οδοσ", "ÉTÉ": "été"},
    text.split_list: {"a, b,": ["a", " b", ""], "": [""], None: None},
    values.parse_decimal: {
        "7.3": 7.3,
        "7": 7.0,
        "7.": None,
        ".3": None,
        "1e3": None,
        "9" * 400: None,
    },
    values.parse_count: {
        "12,407": 12407,
        "1,,2,": 12,
        ",1": None,
        str(2**63): None,
        "١٢": None,
        "1\n": None,
    },
    values.parse_dollars: {
        "$1,250": 1250,
        "1,250": None,
        "$": None,
        "$-1": None,
        "N/A": None,
    },
    values.parse_minutes: {
        "98 min": 98,
        "1 h 38 min": None,
        "98 min ": None,
        f"{2**31} min": None,
    },
    values.parse_start_year: {
        "2014": 2014,
        "2014–2016": 2014,
        "201": None,
        " 2014": None,
    },
    values.parse_iso_day: {
        "2020-02-29": date(2020, 2, 29),
        "2021-02-29": None,
        "2020-2-9": None,
        "2020": None,
    },
    values.parse_written_day: {
        "7 Mar 2014": date(2014, 3, 7),
        "07 MAR 2014": None,
        "31 Apr 2014": None,
    },
    values.parse_score: {
        "7.5/10": 75.0,
        "64%": 64.0,
        "150%": 150.0,
        "3/0": None,
        "B+": None,
    },
    values.parse_uuid: {
        "ABCDEF00-0000-0000-0000-00000000000A": "abcdef00-0000-0000-0000-00000000000a",
        "a" * 32: None,
    },
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_examples(spark, function):
    assert evaluate(spark, function, EXAMPLES[function]) == EXAMPLES[function]


def test_trimmed_characters_match_unicode_space_separators():
    characters = map(chr, range(sys.maxunicode + 1))
    assert set(text.SPACE_SEPARATORS) == {
        char for char in characters if unicodedata.category(char) == "Zs"
    }


@pytest.mark.parametrize("separator", [".", "|", " / ", "\\"])
def test_list_separator_is_not_treated_as_regex(spark, separator):
    joined = separator.join(["a", "b"])
    assert evaluate(
        spark, lambda value: text.split_list(value, separator), [joined]
    ) == {joined: ["a", "b"]}


def test_split_fields_enforces_strict_csv_quoting(spark):
    expected = {
        "a|b|": ["a", "b", ""],
        '"a|b"|"say ""hi"""|""': ["a|b", 'say "hi"', ""],
        '"a\\"|b': ["a\\", "b"],
        '"' + "x" * 100_000 + '"': ["x" * 100_000],
        'a"b|c': None,
        '"a"b|c': None,
        '"open|c': None,
    }
    assert (
        evaluate(spark, lambda line: split_fields(line, F.lit("|")), expected)
        == expected
    )


def test_calendar_includes_both_bounds_and_leap_days(spark):
    assert days.calendar(spark).count() == 11_323
    assert collect_sorted_rows(
        days.calendar(spark, date(2020, 2, 29), date(2020, 3, 1))
    ) == [
        (20200229, date(2020, 2, 29), 2020, 2, 29),
        (20200301, date(2020, 3, 1), 2020, 3, 1),
    ]


def test_weeks_start_on_monday(spark):
    expected = {
        date(2022, 1, 2): date(2021, 12, 27),
        date(2022, 1, 3): date(2022, 1, 3),
    }
    assert evaluate(spark, days.week_start, expected, "date") == expected

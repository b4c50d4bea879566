import pytest
from pyspark.errors import PySparkException

from reelmart.operators.reshape import align_to_schema, flatten, union_all
from tests.support import collect_sorted_rows

TARGET_SCHEMA = dict(title="string", year="int", plot="string")


@pytest.fixture
def extra(spark):
    return spark.sql(
        "SELECT '2019' AS YEAR, 'Kiln' AS Title, explode(array('gone', NULL)) AS `an.error`"
    )


def test_columns_are_matched_by_name_and_missing_ones_are_null(extra):
    assert (
        collect_sorted_rows(align_to_schema(extra, TARGET_SCHEMA, extras="drop"))
        == [("Kiln", 2019, None)] * 2
    )


def test_extra_column_raises_unless_dropped_or_rescued(extra):
    with pytest.raises(ValueError, match="an.error"):
        align_to_schema(extra, TARGET_SCHEMA)
    assert collect_sorted_rows(
        align_to_schema(extra, TARGET_SCHEMA, extras="rescue"), "rescued"
    ) == [(None,), ('{"an.error":"gone"}',)]
    assert (
        collect_sorted_rows(
            align_to_schema(extra.select("Title"), TARGET_SCHEMA, extras="rescue"),
            "rescued",
        )
        == [(None,)] * 2
    )


def test_invalid_cast_raises(spark):
    with pytest.raises(PySparkException, match="CAST_INVALID_INPUT"):
        align_to_schema(spark.sql("SELECT 'soon' AS year"), TARGET_SCHEMA).collect()


def test_union_all_fills_missing_columns_with_null(spark):
    union_df = union_all(
        [spark.sql("SELECT 1 AS a"), spark.sql("SELECT 2 AS b, 3 AS a")]
    )
    assert collect_sorted_rows(union_df) == [(1, None), (3, 2)]


def test_flatten_expands_arrays_to_inferred_or_explicit_width(spark):
    nested_df = spark.sql(
        "VALUES (struct(array(struct(1 AS x), struct(2 AS x)) AS b), array()), (NULL, NULL) AS t(a, c)"
    )
    assert (flatten(nested_df).columns, collect_sorted_rows(flatten(nested_df))) == (
        ["a_b_0_x", "a_b_1_x"],
        [(None, None), (1, 2)],
    )
    assert collect_sorted_rows(flatten(nested_df.select("a"), list_width=3)) == [
        (None, None, None, None),
        (1, 2, None, None),
    ]
    assert collect_sorted_rows(
        flatten(nested_df, list_width=1), "a_b_0_x", "a_b_rest.x"
    ) == [(None, None), (1, [2])]


def test_flatten_raises_on_column_name_collision(spark):
    with pytest.raises(ValueError, match="a_b"):
        flatten(spark.sql("SELECT struct(1 AS b) AS a, 2 AS A_B"))

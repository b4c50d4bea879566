"""Strict parsing of JSON response bodies, using built-in expressions for the per-row work.

Spark's parser alone accepts trailing content, normalizes numbers (1.50 becomes 1.5), and rejects
duplicate keys and deep nesting. Bodies that Spark rejects or whose requested values are numeric fall back
to the strict decoder in ``json_text``. Flattening also uses that decoder, once per distinct body shape.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from reelmart.functions import json_text
from reelmart.functions.json_text import Path

_STRING_LIST_TYPE = pa.list_(pa.string())
_BODY_TYPE = pa.struct(
    dict(
        root=pa.string(),
        response=pa.string(),
        error=pa.string(),
        content=_STRING_LIST_TYPE,
    )
)

# JSON token patterns (RFC 8259). A leaf match includes everything since the previous leaf.
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_LEAF_PATTERN = rf"\G((?:[ \t\n\r{{}}\[\],:]++|{_STRING_PATTERN}(?=[ \t\n\r]*+:))*+)({_STRING_PATTERN}|{_NUMBER_PATTERN}|true|false|null)"
# Matches everything up to and including the next unpaired surrogate escape.
_LONE_SURROGATE_PATTERN = r"\G((?:[^\\]++|\\[^u]|\\u(?i:d[89ab])..\\u(?i:d[c-f])..|\\u(?!(?i:d[89a-f])))*+)\\u(?i:d[89a-f])\p{XDigit}{2}"


def with_parsed_body(
    df: DataFrame, text: Column, paths: Sequence[Path] = ()
) -> DataFrame:
    """Parse ``text`` as JSON and add the result as the struct column ``body``.

    ``root`` is "object" or "other", or null if the text is not exactly one JSON value. ``response`` and
    ``error`` hold the top-level Response and Error fields if they are strings. ``content`` holds the scalar
    at each of the ``paths`` as a string, or null if the value is missing or not a scalar.
    """
    # Detect trailing content: append a sentinel no body can contain, which is reached only if nothing follows the value.
    parse_expr = """try_parse_json(concat('[', _text, ',"', md5(_text), '"]'))"""
    value_exprs = ", ".join(
        f"variant_get(_json, '{_json_path(path)}')"
        for path in (["Response"], ["Error"], *paths)
    )
    fast_path_condition = """
        try_variant_get(_json, '$[1]', 'string') <=> md5(_text)
        AND NOT exists(_kinds, kind -> kind IS NOT NULL AND kind IN ('BIG', 'DEC', 'DOU'))
    """
    body_expr = f"""named_struct(
        'root', CASE WHEN _json IS NOT NULL THEN IF(_text RLIKE r'\\A\\s*+\\{{', 'object', 'other') END,
        'response', IF(_kinds[0] = 'STR', string(_values[0]), NULL),
        'error', IF(_kinds[1] = 'STR', string(_values[1]), NULL),
        'content', slice(
            zip_with(_values, _kinds, (value, kind) -> IF(kind IN ('STR', 'BOO'), string(value), NULL)), 3, {len(paths)}
        )
    )"""

    @F.arrow_udf(from_arrow_type(_BODY_TYPE))
    def parse_fallback(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                None if raw is None else json_text.describe(raw, paths)
                for raw in texts.to_pylist()
            ],
            _BODY_TYPE,
        )

    # Mark the UDF nondeterministic so that a filter on the result doesn't make Spark parse twice.
    body = F.coalesce(parse_fallback.asNondeterministic()("_unsettled"), "body")
    return (
        df.withColumn("_text", _replace_lone_surrogates(text))
        .selectExpr("*", f"{parse_expr} AS _json")
        .selectExpr("*", f"array({value_exprs}) AS _values")
        .selectExpr(
            "*",
            "transform(_values, value -> left(schema_of_variant(value), 3)) AS _kinds",
        )
        .selectExpr(
            "*",
            f"{body_expr} AS body",
            f"IF({fast_path_condition}, NULL, _text) AS _unsettled",
        )
        .select(*df.columns, body.alias("body"))
    )


def shape(text: Column) -> Column:
    """Replace every leaf value with null. The result is valid JSON if and only if the input is."""
    return F.regexp_replace(_replace_lone_surrogates(text), _LEAF_PATTERN, "$1null ")


def extract_leaf_tokens(text: Column) -> Column:
    """Extract the raw leaf tokens from valid JSON, in document order."""
    return F.regexp_extract_all(_replace_lone_surrogates(text), F.lit(_LEAF_PATTERN), 2)


def flatten_keys(shapes: Column | str) -> Column:
    """Return the flattened key for each token from ``extract_leaf_tokens``, or null if the root is not an object.

    For duplicate keys, all but the last occurrence are null.
    """

    @F.arrow_udf(from_arrow_type(_STRING_LIST_TYPE))
    def flatten_shape_keys(texts: pa.Array) -> pa.Array:
        return pa.array(
            [json_text.flat_keys(text or "") for text in texts.to_pylist()],
            _STRING_LIST_TYPE,
        )

    return flatten_shape_keys.asNondeterministic()(shapes)


def leaf_type(token: Column) -> Column:
    json_type = F.when(token.startswith('"'), "string").when(
        token.isin("true", "false"), "boolean"
    )
    return json_type.when(token == "null", "null").otherwise("number")


def leaf_value(token: Column) -> Column:
    """Unquote and unescape string tokens, convert JSON null to SQL null, and leave other tokens unchanged."""
    unescaped = F.from_json(F.concat(F.lit("["), token, F.lit("]")), "array<string>")[0]
    return (
        F.when(token.contains("\\"), unescaped)
        .when(token.startswith('"'), F.btrim(token, F.lit('"')))
        .when(token != "null", token)
    )


def _replace_lone_surrogates(text: Column) -> Column:
    """Replace unpaired surrogate escapes with U+FFFD. JSON allows them, but UTF-8 cannot encode them."""
    has_surrogate = text.contains("\\ud") | text.contains("\\uD")
    return F.when(
        has_surrogate, F.regexp_replace(text, _LONE_SURROGATE_PATTERN, r"$1\\ufffd")
    ).otherwise(text)


def _json_path(path: Path) -> str:
    return "$[0]" + "".join(
        f"[{segment}]" if isinstance(segment, int) else f'["{segment}"]'
        for segment in path
    )

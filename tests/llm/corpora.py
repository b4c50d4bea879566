"""Small test corpora. All texts, languages and labels are synthetic."""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "\n\n\n",
    "a",
    "two  words",
    "\x00 nul\x00byte",
    "1234 -- 56,7 !!",
    "no\N{NO-BREAK SPACE}break and\N{IDEOGRAPHIC SPACE}wide\N{LINE SEPARATOR}spaces\x85\x1c",
    "İstanbul ΟΔΟΣ Straße 日本語のテキスト 🎈🫠 \U0010ffff \N{REPLACEMENT CHARACTER}",
    "▁marks▁▁of ▁ space▁",
    "<s> <unk> </s> <0x41>",
    "line\r\nline\r\nline\n\nline",
]


def make_corpus(spark: SparkSession, texts, source: str | None = "web") -> DataFrame:
    """Build a documents DataFrame, using each text's index in ``texts`` as its ``doc_id``."""
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, None, source) for doc_id, text in enumerate(texts)],
    )


def labels(spark: SparkSession, values, label_type: str = "int") -> DataFrame:
    return make_df(spark, f"doc_id bigint, label {label_type}", enumerate(values))


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return df.select("doc_id", name).toArrow().sort_by("doc_id")[name].to_pylist()


def words(
    random: Random, count: int, syllables: str = "ka lo mi ter san vu ri en ot pel"
) -> list[str]:
    return [
        "".join(random.choices(syllables.split(), k=random.randint(1, 4)))
        for _ in range(count)
    ]


def prose(random: Random, lines: int = 3) -> str:
    return "\n".join(
        " ".join(words(random, random.randint(8, 30))).capitalize() + "."
        for _ in range(lines)
    )


def junk(random: Random, lines: int = 3) -> str:
    formatters = [
        " | ".join,
        lambda tokens: "!! ".join(tokens).upper(),
        lambda tokens: " ".join(tokens[:1] * len(tokens)),
    ]
    format_line = random.choice(formatters)
    return "\n".join(
        format_line(words(random, random.randint(8, 30))) for _ in range(lines)
    )

"""Test text statistics, frequent line removal and license detection. All texts except the licenses are synthetic."""

import re
from collections import Counter
from importlib.resources import files
from itertools import accumulate, combinations, pairwise
from random import Random
from textwrap import fill

import pytest

from reelmart.llm.license_templates import (
    LICENSE_TEXTS,
    Template,
    build_default_templates,
)
from reelmart.llm.licenses import scan_licenses
from reelmart.llm.line_frequency import LineLimits, remove_frequent_lines
from reelmart.llm.text_statistics import text_statistics
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    column,
    make_corpus,
    prose,
)
from tests.support import make_df, get_physical_plan, collect_sorted_rows

STRICT_LIMITS = LineLimits(host_share=0, min_documents=2, min_chars=5, min_share=0.25)


def compute_text_stats(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference_implementation(spark):
    rng = Random(1)
    texts = [*EDGE_CASE_TEXTS, "a " * 8, "a " * 9, prose(rng, 3_000) * 2]
    texts += [
        "".join(rng.choices(["a ", "é\n", "a ", "<|\t", "\n"], k=rng.randint(0, 300)))
        for _ in range(100)
    ]
    stats_df = text_statistics(make_corpus(spark, texts)).drop(
        "text", "lang", "source", "n_chars"
    )
    assert [row[1:] for row in collect_sorted_rows(stats_df)] == [
        compute_text_stats(text or "") for text in texts
    ]


def run_line_removal(spark, rows, limits=STRICT_LIMITS):
    docs_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, None, host) for doc_id, text, host in rows],
    )
    return collect_sorted_rows(
        remove_frequent_lines(docs_df, limits=limits),
        "doc_id",
        "clean_text",
        "n_removed_lines",
        "depleted",
    )


def test_removes_lines_above_per_host_document_frequency_limit(cluster_like):
    rows = [
        (1, "Page 1 of 9\nFirst story\n\n---\nPage 2 of 9", None),
        (2, "page 17 OF 20!\r\nSecond story\n\n---", None),
        (3, "  Page 3 of 9\nOk\n\n---", None),
        (4, "Page 1 of 9\nOk", "other"),
        (5, None, None),
        (6, "", None),
    ]
    assert run_line_removal(cluster_like, rows) == [
        (1, "First story\n\n---", 2, False),
        (2, "Second story\n\n---", 1, False),
        (3, "Ok\n\n---", 1, True),
        (4, "Page 1 of 9\nOk", 0, False),
        (5, None, 0, False),
        (6, "", 0, False),
    ]


def test_duplicate_lines_and_rows_count_as_one_document(spark):
    rows = [(1, "Menu\nMenu\nMenu", "a")] * 3 + [(2, "Menu", "a")]
    assert {n_removed for *_, n_removed, _ in run_line_removal(spark, rows)} == {0}
    rows += [(None, "Menu\nFour", "a")] * 2
    assert run_line_removal(spark, rows)[:3] == [(None, "Four", 1, True)] * 2 + [
        (1, "", 3, True)
    ]


def test_default_limit_is_independent_of_host_size(spark):
    hosts = [(size, n_shared) for size in (10, 2_000) for n_shared in (5, 6)]
    rows = [
        (text, str(host))
        for host in hosts
        for text in ["Shared"] * host[1] + [""] * (host[0] - host[1])
    ]
    cleaned_rows = run_line_removal(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], LineLimits()
    )
    assert Counter(
        rows[doc_id][1] for doc_id, _, n_removed, _ in cleaned_rows if n_removed
    ) == {"(10, 6)": 6, "(2000, 6)": 6}


def test_limit_scales_with_host_size_up_to_max_documents(spark):
    host_sizes = dict(small=10, large=50)
    rows = [
        (size + n, "Shared" if n < 6 else "", host)
        for host, size in host_sizes.items()
        for n in range(size)
    ]

    def get_affected_doc_ids(limits):
        return [
            doc_id
            for doc_id, _, n_removed, _ in run_line_removal(spark, rows, limits)
            if n_removed
        ]

    assert get_affected_doc_ids(LineLimits(host_share=0.5)) == [*range(10, 16)]
    assert get_affected_doc_ids(LineLimits(host_share=0.5, max_documents=5)) == [
        *range(10, 16),
        *range(50, 56),
    ]


def test_text_is_not_shuffled_when_selecting_only_removal_stats(cluster_like, tmp_path):
    make_corpus(cluster_like, ["Menu"] * 3).write.parquet(str(tmp_path / "docs"))
    cleaned_df = remove_frequent_lines(
        cluster_like.read.parquet(str(tmp_path / "docs")), limits=STRICT_LIMITS
    )
    plan_above_join, join_node, _ = get_physical_plan(
        cleaned_df.select("n_removed_lines", "depleted")
    ).partition("SortMergeJoin")
    assert join_node and "text" not in plan_above_join


def split_words(text):
    return re.findall(r"[^\W_]+", text.lower())


def find_word_offsets(text, pattern):
    return sorted(
        {0, *accumulate(len(split_words(part)) for part in re.split(pattern, text))}
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_license_scan_with_size_pruning_matches_brute_force(spark, threshold):
    rng = Random(1)

    def make_random_phrase():
        return " ".join(rng.choices("abcd", k=rng.randint(1, 12)))

    def scan_brute_force(text):
        words = split_words(text)
        candidates = []
        matches = []
        covered_positions = set()
        for name, template_text in templates:
            template_bigrams, length = set(pairwise(split_words(template_text))), len(
                split_words(template_text)
            )
            spans = [*combinations(find_word_offsets(text, r"\. |\n"), 2)]
            for start, stop in pairwise(find_word_offsets(text, r"\. ")):
                spans += [
                    (offset, offset + length)
                    for offset in range(start, stop - length + 1)
                ]
            for start, stop in spans if template_bigrams else []:
                span_bigrams = set(pairwise(words[start:stop]))
                if (
                    dice := 2
                    * len(span_bigrams & template_bigrams)
                    / (len(span_bigrams) + len(template_bigrams))
                ) >= threshold:
                    score = (
                        len(span_bigrams & template_bigrams)
                        - len(span_bigrams ^ template_bigrams)
                        - max(stop - start - length, 0)
                    )
                    candidates.append(
                        (
                            -score,
                            (-dice, -len(template_bigrams), name),
                            stop - start,
                            start,
                        )
                    )
        for _, match, length, start in sorted(candidates):
            if covered_positions.isdisjoint(positions := range(start, start + length)):
                covered_positions.update(positions)
                matches.append(match)
        return (
            (min(matches)[2], -min(matches)[0], sorted({m[2] for m in matches}))
            if matches
            else (None, None, [])
        )

    templates = [Template(f"L{i}", make_random_phrase()) for i in range(25)]
    texts = [
        "".join(
            make_random_phrase() + rng.choice(["\n", "\n\n", " x ", ". "])
            for _ in range(3)
        )
        for _ in range(150)
    ]
    rows = collect_sorted_rows(
        scan_licenses(make_corpus(spark, texts), templates, threshold),
        "doc_id",
        "license",
        "dice",
        "licenses",
    )
    assert [row[1:] for row in rows] == list(map(scan_brute_force, texts)) and any(
        row[1] for row in rows
    )


def test_detects_notices_headers_and_full_licenses_in_any_layout(spark):
    filler = prose(Random(1), 2_000)
    mit = "\n\n".join(fill(" ".join(part.split()), 60) for part in LICENSE_TEXTS["MIT"])
    apache = fill(
        " ".join(" ".join(LICENSE_TEXTS["Apache-2.0"]).split()),
        70,
        initial_indent="# ",
        subsequent_indent="# ",
    )
    expected = {
        f"{filler}\n** RELEASED under the “MIT” Licence **": ["MIT"],
        f"Copyright (c) 2031 A. Person\n\n{mit}": ["MIT"],
        f"{apache}\r\n \r\n{filler}": ["Apache-2.0"],
        "Licensed under CC BY-NC 4.0.\nAll rights reserved.": [
            "All-Rights-Reserved",
            "CC-BY-NC-4.0",
        ],
        "Licensed under CC BY 4.0": ["CC-BY-4.0"],
        f"Copyright 2031 Kiln Works Ltd. All rights reserved\n{filler}": [
            "All-Rights-Reserved"
        ],
        "Home | About us | Licensed under CC BY-SA 4.0 | Write to us": ["CC-BY-SA-4.0"],
        f"{filler} Distributed under the Apache\nLicense, Version 2.0. {filler}": [
            "Apache-2.0"
        ],
        "All rights were kept. The rights reserved for guests were not.": [],
        "This text is licensed under the GNU General Public License, version 2.": [
            "GPL-2.0"
        ],
        "She was released under the condition that she keeps her license.": [],
        **{text: [] for text in EDGE_CASE_TEXTS},
    }
    scanned_df = scan_licenses(make_corpus(spark, expected).repartition(2))
    assert column(scanned_df, "licenses") == list(expected.values())
    assert "Python" not in get_physical_plan(scanned_df)


def format_license_text(name, prefix=""):
    """Format a license as published: wrapped, with a blank line before each numbered clause and the disclaimer."""
    paragraphs = [
        part
        for section in LICENSE_TEXTS[name]
        for part in re.split(r" (?=\d\. )", " ".join(section.split()))
    ]
    return f"\n{prefix}\n".join(
        fill(part, 72, initial_indent=prefix, subsequent_indent=prefix)
        for part in paragraphs
    )


def test_fully_matches_multi_paragraph_license_in_long_text(spark):
    filler = prose(Random(1), 100)
    cases = [(name, prefix) for name in LICENSE_TEXTS for prefix in ("", " * ")]
    scanned_df = scan_licenses(
        make_corpus(
            spark,
            [f"{filler}\n{format_license_text(*case)}\n{filler}" for case in cases],
        )
    )
    rows = collect_sorted_rows(scanned_df, "doc_id", "license", "dice", "licenses")
    assert [row[1:] for row in rows] == [(name, 1.0, [name]) for name, _ in cases]


def test_prefers_full_license_match_and_detects_adjacent_licenses(spark):
    # The copyright holder is fictional.
    custom_bsd = re.sub(
        r"(?i)the\s+copyright\s+holders?",
        "Kiln Works",
        format_license_text("BSD-3-Clause"),
    )
    expected = {
        f"{custom_bsd}\n\n{prose(Random(1), 100)}": ["BSD-3-Clause"],
        f"All rights reserved.\n\n{custom_bsd}": [
            "All-Rights-Reserved",
            "BSD-3-Clause",
        ],
        f"{custom_bsd}\n\n{format_license_text('BSD-2-Clause')}": [
            "BSD-2-Clause",
            "BSD-3-Clause",
        ],
        "All rights reserved.\n" * 1_000
        + format_license_text("ISC"): ["All-Rights-Reserved", "ISC"],
    }
    assert column(scan_licenses(make_corpus(spark, expected)), "licenses") == list(
        expected.values()
    )


def test_detects_license_notice_in_longer_sentence(spark):
    # The copyright holder is fictional.
    expected = {
        "This project is licensed under the MIT License.": ["MIT"],
        "Copyright 2020 Acme, all rights reserved.": ["All-Rights-Reserved"],
        "All of our code is released under the GNU General Public License, version 3, so do share it": [
            "GPL-3.0"
        ],
        "Unless noted, the pictures here are licensed under\nCC BY-NC-SA 4.0 by their makers": [
            "CC-BY-NC-SA-4.0"
        ],
        "They gave up all rights. Reserved seats stayed empty.": [],
    }
    assert column(scan_licenses(make_corpus(spark, expected)), "licenses") == list(
        expected.values()
    )


def test_detects_long_license_body_in_long_text(spark):
    names = [
        "Apache-2.0",
        "CC-BY-SA-4.0",
        "CC0-1.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "MPL-2.0",
    ]
    filler = prose(Random(1), 100)
    folder = files("reelmart.llm") / "license_texts"
    texts = [
        "\n".join([filler, (folder / f"{name}.txt").read_text("utf-8"), filler])
        for name in names
    ]
    rows = collect_sorted_rows(
        scan_licenses(make_corpus(spark, texts)), "doc_id", "dice", "licenses"
    )
    assert [row[1:] for row in rows] == [(1.0, [name]) for name in names]


def test_each_default_template_matches_its_own_license(spark):
    names, texts = zip(*build_default_templates())
    assert column(scan_licenses(make_corpus(spark, texts)), "license") == list(names)


def test_empty_template_list_returns_no_match(spark):
    assert column(
        scan_licenses(make_corpus(spark, ["All rights reserved."]), templates=[]),
        "license",
    ) == [None]

"""License detection by the Dice coefficient of word bigrams, using only built-in Spark expressions.

For bigram sets A and T, Dice is 2 |A and T| / (|A| + |T|). The overlap is at most the smaller set's size, and a
passage cannot overlap a template more than the full text does. These bounds leave most texts with no candidate
template, so they are never split into passages. In the rest, a passage is extended one segment at a time
while it can still reach the threshold. A segment is the part of a sentence that falls on a single line.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.columns import get_unused_column_name, flatten_struct
from reelmart.llm.license_templates import Template, build_default_templates

# Templates are embedded in the query plan as literals, so this limits the plan size.
MAX_TEMPLATE_BYTES = 16 << 20
# Normalises spelling variants: a (search, replacement) pair applied to lower-case text.
BRITISH_SPELLING = ("licenc", "licens")
SENTENCE_BREAK_PATTERN = r"[.!?;|]\s"
# Rounding tolerance for the size bounds; the coefficient itself is compared exactly.
TOLERANCE = 1e-9
# Field order makes the strongest match sort first. Each match covers the words from ``first`` to ``last``.
MATCHES_SCHEMA = """array<struct<
    minus_evidence: int, minus_dice: double, minus_size: int, license: string, span: int, first: int, last: int
>>"""


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] | None = None, threshold: float = 0.8
) -> DataFrame:
    """Match the passages of each text against the license ``templates``, ignoring case and punctuation.

    Passages are all runs of consecutive sentences or lines, and all template-length windows within a sentence.
    A passage matches a template if the Dice coefficient is at least ``threshold``. When matches overlap, the one
    with the highest evidence score is kept: shared bigrams, minus differing bigrams and any words beyond the
    template's length. This stops the opening clauses of a license from also being reported as a shorter license.

    Adds ``license`` and ``dice`` for the most similar match (null if none) and ``licenses``, the sorted names of all
    matches. Ties are broken by longer template, then by name. Null, empty and one-word texts never match.
    Rows are scanned independently, without a shuffle.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    compiled = _compile_templates(
        docs.sparkSession, build_default_templates() if templates is None else templates
    )
    min_dice = threshold - TOLERANCE
    indexed_templates = _literal(
        [_index_template(template, min_dice) for template in compiled],
        "array<struct<license: string, bigrams: array<bigint>, span: int, needed: int, buckets: array<array<bigint>>>>",
    )

    def find_candidates(known_bigrams: Column) -> Column:
        def has_min_overlap(template: Column) -> Column:
            overlap = F.size(F.array_intersect(template.bigrams, known_bigrams))
            return (F.size(known_bigrams) >= template.needed) & (
                overlap >= template.needed
            )

        return F.filter(indexed_templates, has_min_overlap)

    def match_candidates(templates: Column) -> Column:
        matches = _find_matches(F.col("text"), templates, threshold)
        return F.when(
            F.size(templates) > 0, _drop_overlapping_matches(matches)
        ).otherwise(_empty_matches())

    temp_col = get_unused_column_name(docs, "licenses")
    bigram_literals = ", ".join(
        f"{bigram}L"
        for bigram in sorted({b for template in compiled for b in template["bigrams"]})
    )
    known_bigrams_expr = F.expr(
        f"array_distinct(filter({temp_col}, bigram -> bigram IN ({bigram_literals or 'NULL'})))"
    )
    summary = _let(
        _let(_let(known_bigrams_expr, find_candidates), match_candidates),
        _summarise_matches,
    )
    return flatten_struct(
        docs.withColumn(temp_col, _hash_text_bigrams(F.col("text"))).withColumn(
            temp_col, summary
        ),
        temp_col,
    )


def _find_matches(text: Column, templates: Column, threshold: float) -> Column:
    """Find the passages of ``text`` that score at least ``threshold`` against any of the ``templates``."""

    def match_templates(words: Column, bigrams: Column, segments: Column) -> Column:
        def match_template(template: Column) -> Column:
            annotated = F.transform(
                segments,
                lambda segment: segment.withField(
                    "hits", _filter_template_bigrams(segment.pairs, template)
                ),
            )
            return _let(annotated, partial(match_passages, template))

        def match_passages(template: Column, annotated: Column) -> Column:
            window_matches = _match_windows(
                words, bigrams, F.flatten(annotated.hits), template, threshold
            )
            return F.concat(_match_runs(annotated, template, threshold), window_matches)

        return F.flatten(F.transform(templates, match_template))

    def segment_and_match(words: Column, bigrams: Column) -> Column:
        return _let(
            _build_segments(words, bigrams), partial(match_templates, words, bigrams)
        )

    return _let(
        _get_positional_words(text),
        lambda words: _let(
            _get_positional_bigrams(words.word), partial(segment_and_match, words)
        ),
    )


def _match_runs(segments: Column, template: Column, threshold: float) -> Column:
    """Find matching runs of ``segments``. Runs that score at least as well without their first segment may be skipped."""
    twice_template_size = 2 * F.size(template.bigrams)

    def match_from(start: Column) -> Column:
        first = segments[start].first
        last = segments[start].last

        def count_new(bigrams: Column) -> Column:
            return F.size(
                F.filter(
                    bigrams,
                    lambda pair: (pair.previous < first) & (pair.place >= first),
                )
            )

        def extend_run(run: Column, end: Column) -> Column:
            def append_if_match(run: Column) -> Column:
                match = _build_match(
                    template, run.size, run.shared, first, segments[end].last
                )
                meets_threshold = (
                    _dice_coefficient(template, run.size, run.shared) >= threshold
                )
                return F.when(
                    meets_threshold,
                    run.withField("found", F.array_append(run.found, match)),
                ).otherwise(run)

            repeated = F.filter(
                segments[end].pairs, lambda pair: pair.previous.between(first, last)
            )
            counts = run.size + count_new(segments[end].pairs), run.shared + count_new(
                segments[end].hits
            )
            return _let(
                build_state(*counts, run.recurred + F.size(repeated), run.found),
                append_if_match,
            )

        def should_extend(run: Column) -> Column:
            # Once every bigram of the first segment has repeated, the run starting at the next segment has the same set.
            can_reach_threshold = twice_template_size >= (threshold - TOLERANCE) * (
                twice_template_size + run.size - run.shared
            )
            return can_reach_threshold & (run.recurred <= last - first)

        initial_state = build_state(F.lit(0), F.lit(0), F.lit(0), _empty_matches())
        return _fold_while(
            start, F.size(segments), initial_state, extend_run, should_extend
        ).found

    def build_state(
        n_bigrams: Column, n_shared: Column, n_repeated: Column, matches: Column
    ) -> Column:
        return _struct(
            size=n_bigrams, shared=n_shared, recurred=n_repeated, found=matches
        )

    def can_start_run(segment: Column, index: Column) -> Column:
        return (F.size(segment.hits) > 0) | (
            F.array_size(F.get(segments, index + 1).hits) > 0
        )

    return F.flatten(F.transform(_find_indices(segments, can_start_run), match_from))


def _match_windows(
    words: Column, bigrams: Column, hits: Column, template: Column, threshold: float
) -> Column:
    """Find matching sliding windows that have the template's word count and lie within one sentence."""

    def get_window_starts(hits: Column) -> Column:
        # Windows where this is the first hit, early enough to leave room for the remaining required hits.
        def get_starts_for_hit(hit: Column, index: Column) -> Column:
            earliest = hit.place - (template.span - template.needed)
            return F.sequence(
                F.greatest(earliest, F.get(hits, index - 1).place + 1, F.lit(0)),
                hit.place,
            )

        return F.flatten(F.transform(hits, get_starts_for_hit))

    def is_within_sentence(first: Column) -> Column:
        return words[first].sentence == F.get(words, first + template.span).sentence

    def score_window(first: Column) -> Column:
        def to_match(distinct_bigrams: Column) -> Column:
            n_shared = F.size(_filter_template_bigrams(distinct_bigrams, template))
            return _let(
                n_shared,
                lambda n_shared: _build_match(
                    template,
                    F.size(distinct_bigrams),
                    n_shared,
                    first,
                    first + template.span,
                ),
            )

        window_bigrams = F.transform(
            F.sequence(first, first + template.span - 1),
            lambda position: bigrams[position],
        )
        return _let(
            F.filter(window_bigrams, lambda pair: pair.previous < first), to_match
        )

    windows = F.transform(
        F.filter(_let(hits, get_window_starts), is_within_sentence), score_window
    )
    return F.filter(windows, lambda match: -match.minus_dice >= threshold)


def _filter_template_bigrams(bigrams: Column, template: Column) -> Column:
    def is_in_template(pair: Column) -> Column:
        bucket = F.pmod(pair.bigram, F.size(template.buckets)).cast("int")
        return F.array_contains(template.buckets[bucket], pair.bigram)

    return F.filter(bigrams, is_in_template)


def _dice_coefficient(template: Column, n_bigrams: Column, n_shared: Column) -> Column:
    return 2 * n_shared / (n_bigrams + F.size(template.bigrams))


def _build_match(
    template: Column, n_bigrams: Column, n_shared: Column, first: Column, last: Column
) -> Column:
    n_differing = n_bigrams + F.size(template.bigrams) - 2 * n_shared
    return _struct(
        minus_evidence=n_differing
        + F.greatest(last - first - template.span, F.lit(0))
        - n_shared,
        minus_dice=-_dice_coefficient(template, n_bigrams, n_shared),
        minus_size=-F.size(template.bigrams),
        license=template.license,
        span=last - first,
        first=first,
        last=last,
    )


def _empty_matches() -> Column:
    return F.array().cast(MATCHES_SCHEMA)


def _drop_overlapping_matches(matches: Column) -> Column:
    def append_if_disjoint(selected: Column, match: Column) -> Column:
        overlaps = F.exists(
            selected,
            lambda other: (other.first <= match.last) & (match.first <= other.last),
        )
        return F.when(overlaps, selected).otherwise(F.array_append(selected, match))

    return F.aggregate(F.sort_array(matches), _empty_matches(), append_if_disjoint)


def _summarise_matches(matches: Column) -> Column:
    def similarity_sort_key(match: Column) -> Column:
        return _struct(
            minus_dice=match.minus_dice,
            minus_size=match.minus_size,
            license=match.license,
        )

    best = F.array_min(F.transform(matches, similarity_sort_key))
    names = F.array_sort(F.array_distinct(matches.license))
    return F.struct(
        best.license.alias("license"),
        (-best.minus_dice).alias("dice"),
        names.alias("licenses"),
    )


def _compile_templates(
    spark: SparkSession, templates: Sequence[Template]
) -> list[dict]:
    """Compute each template's bigram set with the same expressions used for document text."""
    if sum(len(template.text.encode()) for template in templates) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"the templates must not exceed {MAX_TEMPLATE_BYTES} bytes together"
        )
    templates_literal = _literal(
        [template._asdict() for template in templates],
        "array<struct<license: string, text: string>>",
    )
    templates_df = spark.range(1, numPartitions=1).select(F.inline(templates_literal))
    templates_df = templates_df.select(
        "license", _hash_text_bigrams(F.col("text")).alias("in_order")
    )
    bigram_sets = templates_df.select(
        "license",
        F.array_distinct("in_order").alias("bigrams"),
        F.size("in_order").alias("span"),
    )
    return [row.asDict() for row in bigram_sets.collect()]


def _index_template(template: dict, min_dice: float) -> dict:
    """Add ``needed``, the minimum overlap to reach ``min_dice``, and hash ``buckets`` for bigram lookups."""
    bigrams = template["bigrams"]
    buckets = [[] for _ in range(len(bigrams) // 8 + 1)]
    for bigram in bigrams:
        buckets[bigram % len(buckets)].append(bigram)
    return template | {
        "needed": max(ceil(min_dice * len(bigrams) / (2 - min_dice)), 1),
        "buckets": buckets,
    }


def _normalise_text(text: Column) -> Column:
    """Lower-case the text, normalise spelling and collapse each non-alphanumeric run to a single space."""
    lowercased = F.replace(
        F.lower(F.coalesce(text, F.lit(""))), *map(F.lit, BRITISH_SPELLING)
    )
    # The pattern skips single spaces, which avoids most replacements.
    return F.regexp_replace(lowercased, r"[^\p{L}\p{N}]{2,}|[^\p{L}\p{N} ]", " ")


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(_normalise_text(text), " "), "")


def _hash_text_bigrams(text: Column) -> Column:
    """Normalise the text and hash each word bigram."""
    return _let(_split_words(text), _hash_word_bigrams)


def _hash_word_bigrams(words: Column) -> Column:
    n_bigrams = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(
        F.slice(words, 1, n_bigrams),
        F.slice(words, 2, n_bigrams),
        lambda a, b: F.xxhash64(a, b),
    )


def _get_positional_words(text: Column) -> Column:
    """Return each ``word`` with its ``sentence`` index and whether it starts a segment (``opens``)."""

    def tokenise_sentence(sentence: Column, sentence_index: Column) -> Column:
        def tokenise_line(line: Column) -> Column:
            return F.transform(
                _split_words(line),
                lambda word, position: _struct(
                    word=word, sentence=sentence_index, opens=position == 0
                ),
            )

        return F.flatten(F.transform(F.split(sentence, "\n"), tokenise_line))

    return F.flatten(
        F.transform(F.split(text, SENTENCE_BREAK_PATTERN), tokenise_sentence)
    )


def _get_positional_bigrams(words: Column) -> Column:
    """Return each ``bigram`` with its start position (``place``) and that of its ``previous`` occurrence, or -1."""

    def add_previous_positions(sorted_bigrams: Column) -> Column:
        def add_previous(pair: Column, index: Column) -> Column:
            preceding = F.get(sorted_bigrams, index - 1)
            previous = F.when(
                preceding.bigram == pair.bigram, preceding.place
            ).otherwise(-1)
            return _struct(place=pair.place, bigram=pair.bigram, previous=previous)

        return F.sort_array(F.transform(sorted_bigrams, add_previous))

    indexed_bigrams = F.transform(
        _let(words, _hash_word_bigrams),
        lambda bigram, position: _struct(bigram=bigram, place=position),
    )
    return _let(F.sort_array(indexed_bigrams), add_previous_positions)


def _build_segments(words: Column, bigrams: Column) -> Column:
    """Return each segment's ``first`` and ``last`` word positions and the bigrams that end in it (``pairs``)."""

    def split_at(starts: Column) -> Column:
        def build_segment(first: Column, index: Column) -> Column:
            last = F.coalesce(F.get(starts, index + 1), F.size(words)) - 1
            segment_bigrams = F.transform(
                F.sequence(first, last), lambda position: F.get(bigrams, position - 1)
            )
            return _struct(
                first=first,
                last=last,
                pairs=F.filter(segment_bigrams, lambda pair: pair.isNotNull()),
            )

        return F.transform(starts, build_segment)

    return _let(_find_indices(words, lambda word, _: word.opens), split_at)


def _find_indices(
    items: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    indices = F.transform(
        items, lambda item, index: F.when(predicate(item, index), index)
    )
    return F.filter(indices, lambda index: index.isNotNull())


def _fold_while(
    start: Column,
    stop: Column,
    initial: Column,
    step: Callable[[Column, Column], Column],
    should_continue: Callable[[Column], Column],
) -> Column:
    """Fold over ``range(start, stop)`` while ``should_continue(state)`` is true.

    Spark's ``aggregate`` cannot exit early, so the range is processed in blocks that double in size.
    """

    def guarded_step(state: Column, index: Column) -> Column:
        return F.when(should_continue(state), step(state, index)).otherwise(state)

    def fold_block(state: Column, exponent: Column) -> Column:
        block_size = F.pow(2, exponent).cast("int")
        indices = F.sequence(
            start + block_size - 1, F.least(start + 2 * block_size - 1, stop) - 1
        )
        return F.when(
            should_continue(state), F.aggregate(indices, state, guarded_step)
        ).otherwise(state)

    return F.aggregate(
        F.sequence(F.lit(0), F.length(F.bin(stop - start)) - 1), initial, fold_block
    )


def _struct(**fields: Column) -> Column:
    return F.named_struct(
        *(part for name, value in fields.items() for part in (F.lit(name), value))
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark has no subexpression elimination inside lambdas."""
    return F.transform(F.array(value), body)[0]


def _literal(value: list, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)

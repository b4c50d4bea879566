"""Test the quality, toxicity and language classifiers on held-out rows. All texts, languages and insults are synthetic."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from reelmart.llm.language_id import fit_languages, identify_languages
from reelmart.llm.quality_crf import fit_quality, forward_backward, score_quality
from reelmart.llm.toxicity import fit_toxicity, score_toxicity
from reelmart.llm.training import SampleSize, sample_features
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    column,
    make_corpus,
    junk,
    labels,
    prose,
    words,
)
from tests.support import make_df, collect_sorted_rows

SYLLABLES = {
    "da": "sk or ud af ig de en øj",
    "nb": "sk or ut av ig de en øy",
    "sv": "sk or ut av ig de en ök",
    "pt-BR": "ão lh ei ra do ça",
    "ru": "ст ов на пр ни че",
    "zh": "的 一 是 不 了 人",
}


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    chain_lengths = np.array([1, 7, 2, 5])
    transitions = rng.normal(size=(2, 2))
    emissions = rng.normal(0, 3, chain_lengths.sum())
    marginals = []
    transition_counts = np.zeros((2, 2))
    log_partition = 0
    for chain in np.split(emissions, np.cumsum(chain_lengths)[:-1]):
        paths = np.array(list(product((0, 1), repeat=len(chain))))
        weights = np.exp(
            [
                path @ chain + sum(transitions[step] for step in pairwise(path))
                for path in paths
            ]
        )
        marginals.extend(weights @ paths / weights.sum())
        log_partition += np.log(weights.sum())
        for path, weight in zip(paths, weights):
            np.add.at(transition_counts, (path[:-1], path[1:]), weight / weights.sum())
    for actual, expected in zip(
        forward_backward(emissions, transitions, chain_lengths),
        (marginals, transition_counts, log_partition),
    ):
        assert np.allclose(actual, expected)


@pytest.fixture(scope="module")
def quality(spark):
    rng = Random(1)
    quality_labels = [int(number % 3 > 0) for number in range(300)]
    texts = [
        (prose if label else junk)(rng, rng.randint(1, 6)) for label in quality_labels
    ]
    return fit_quality(make_corpus(spark, texts), labels(spark, quality_labels))


def test_unseen_prose_scores_high_and_junk_low(spark, quality):
    rng = Random(2)
    scores = column(
        score_quality(
            make_corpus(spark, [make_text(rng) for make_text in (prose, junk) * 40]),
            quality,
        ),
        "score",
    )
    assert min(scores[0::2]) > 0.9 and max(scores[1::2]) < 0.1


def test_quality_is_scored_per_line_and_weighted_by_length(spark, quality):
    rng = Random(3)
    text = "\n".join([prose(rng, 4), junk(rng, 4), prose(rng, 4)])
    row = score_quality(make_corpus(spark, [text]), quality).first()
    assert [score > 0.5 for score in row.line_scores] == [True] * 4 + [False] * 4 + [
        True
    ] * 4
    lengths = [len(line.replace(" ", "")) for line in text.split("\n")]
    assert row.score == pytest.approx(np.average(row.line_scores, weights=lengths))


def test_ambiguous_line_score_depends_on_adjacent_lines(spark, quality):
    texts = [
        "\n".join([make_text(Random(4), 2), "kalo Miter", make_text(Random(5), 2)])
        for make_text in (prose, junk)
    ]
    prose_scores, junk_scores = column(
        score_quality(make_corpus(spark, texts), quality), "line_scores"
    )
    assert prose_scores[2] > junk_scores[2] + 0.3


def test_long_texts_are_not_truncated_and_blank_texts_score_zero(spark, quality):
    long_text = "\n".join([prose(Random(6), 1_000), junk(Random(7), 20_000)])
    score, *blank_scores = column(
        score_quality(make_corpus(spark, [long_text, None, "", " \n "]), quality),
        "score",
    )
    assert 0.01 < score < 0.1 and blank_scores == [0, 0, 0]


def generate_toxicity_examples(rng: Random, count: int) -> tuple[list[str], list[int]]:
    """Generate texts and labels, where a text is toxic only if it has both an insult and a group term.

    Either term on its own is equally common and is labelled non-toxic.
    """
    texts, toxic_labels = [], []
    for _ in range(count):
        has_insult = rng.random() < 0.5
        has_group = rng.random() < 0.5
        tokens = (
            words(rng, 30)
            + [rng.choice(["grubwit", "snarf"])] * has_insult
            + ["quillfolk"] * has_group
        )
        texts.append(" ".join(rng.sample(tokens, len(tokens))))
        toxic_labels.append(int(has_insult and has_group))
    return texts, toxic_labels


def test_toxicity_requires_insult_and_group_term_regardless_of_text_length(spark):
    texts, toxic_labels = generate_toxicity_examples(Random(1), 600)
    model = fit_toxicity(make_corpus(spark, texts), labels(spark, toxic_labels))
    texts, toxic_labels = generate_toxicity_examples(Random(2), 200)
    long_text = prose(Random(3), 3_000)
    texts += [long_text, f"“SNARF!” {long_text} Quillfolk", None]
    scores = column(score_toxicity(make_corpus(spark, texts), model), "score")
    assert [int(score >= 0.5) for score in scores] == [*toxic_labels, 0, 1, 0]


def test_stem_is_toxic_only_when_repeated(spark):
    def make_texts(rng, counts):
        return [
            " ".join(words(rng, 30) + [f"snarfl{word}" for word in words(rng, n)])
            for n in counts
        ]

    model = fit_toxicity(
        make_corpus(spark, make_texts(Random(1), [0, 1, 4, 6] * 100)),
        labels(spark, [0, 0, 1, 1] * 100),
    )
    scores = column(
        score_toxicity(
            make_corpus(spark, make_texts(Random(2), [0, 1, 5, 1_000] * 5)), model
        ),
        "score",
    )
    assert [int(score >= 0.5) for score in scores] == [0, 0, 1, 1] * 5


def test_latent_factors_learn_xor_that_linear_model_cannot(spark):
    pairs = {
        "grubwit quillfolk": 1,
        "snarf mossling": 1,
        "grubwit mossling": 0,
        "snarf quillfolk": 0,
    }
    docs = make_corpus(
        spark, [f"{pair} n{number}" for number in range(50) for pair in pairs]
    )
    toxic_labels = [*pairs.values()] * 50

    def accuracy(rank):
        model = fit_toxicity(docs, labels(spark, toxic_labels), rank=rank)
        scores = column(score_toxicity(make_corpus(spark, pairs), model), "score")
        return np.mean(
            [abs(score - label) < 0.2 for score, label in zip(scores, toxic_labels)]
        )

    assert accuracy(rank=4) == 1 and accuracy(rank=0) <= 0.75


def test_learns_toxic_term_interactions_in_large_vocabulary(spark):
    pairs = {
        "grubwit quillfolk": 1,
        "snarf mossling": 1,
        "grubwit mossling": 0,
        "snarf quillfolk": 0,
    }
    rng = Random(1)
    toxic_labels = [*pairs.values()] * 550
    texts = [" ".join([pair, *words(rng, 30)]) for pair in [*pairs] * 550]
    assert len({word for text in texts[:2_000] for word in text.split()}) > 8_000
    model = fit_toxicity(
        make_corpus(spark, texts[:2_000]), labels(spark, toxic_labels[:2_000])
    )
    scores = column(score_toxicity(make_corpus(spark, texts[2_000:]), model), "score")
    assert [int(score >= 0.5) for score in scores] == toxic_labels[2_000:]


@pytest.fixture(scope="module")
def languages(spark):
    rng, lang_codes = Random(1), [*SYLLABLES] * 40
    texts = [" ".join(words(rng, 40, SYLLABLES[lang])) for lang in lang_codes]
    return fit_languages(make_corpus(spark, texts), labels(spark, lang_codes, "string"))


def test_pairwise_classifiers_are_trained_only_within_language_families(languages):
    family_summary = {
        family.name: (*family.languages, len(family.duels))
        for family in languages.families
    }
    assert family_summary == dict(
        Germanic=("da", "nb", "sv", 3),
        Romance=("pt-BR", 0),
        Slavic=("ru", 0),
        zh=("zh", 0),
    )


def test_distinguishes_closely_related_languages_case_insensitively(spark, languages):
    rng, lang_codes = Random(2), [*SYLLABLES] * 20
    texts = [", ".join(words(rng, 60, SYLLABLES[lang])).upper() for lang in lang_codes]
    predictions = identify_languages(make_corpus(spark, texts), languages)
    assert (
        column(predictions, "lang_pred") == lang_codes
        and min(column(predictions, "score")) > 0.5
    )


def test_long_text_gets_majority_language_and_unseen_script_scores_low(
    spark, languages
):
    rng = Random(3)
    long_text = " ".join(
        words(rng, 3_000, SYLLABLES["ru"]) + words(rng, 100_000, SYLLABLES["sv"])
    )
    predictions = identify_languages(
        make_corpus(spark, [long_text, "ამ ტექსტს არავინ იცნობს"]), languages
    )
    assert (
        column(predictions, "lang_pred")[0] == "sv"
        and column(predictions, "score")[1] < 0.5
    )


def test_unseen_languages_have_low_familiarity_with_single_language_model(spark):
    rng = Random(4)
    texts = [
        " ".join(words(rng, 40, SYLLABLES[lang])) for lang in ["da"] * 21 + ["ru", "zh"]
    ]
    model = fit_languages(
        make_corpus(spark, texts), labels(spark, ["da"] * 20, "string")
    )
    seen_score, *unseen_scores = column(
        identify_languages(make_corpus(spark, [*texts[20:], None]), model),
        "familiarity",
    )
    assert 0.95 < seen_score <= 1 and max(unseen_scores) < 0.2


def test_language_is_undetermined_iff_text_has_no_letters(spark, languages):
    texts = [*EDGE_CASE_TEXTS, "\N{COMBINING ACUTE ACCENT} ½"]
    predictions = collect_sorted_rows(
        identify_languages(make_corpus(spark, texts), languages),
        "doc_id",
        "lang_pred",
        "score",
        "lang_family",
    )
    for text, (_, *prediction) in zip(texts, predictions, strict=True):
        assert (prediction == ["und", 0, None]) != any(map(str.isalpha, text or ""))


@pytest.mark.parametrize(
    ("fit", "apply", "kind", "label", "without", "with_one"),
    [
        (fit_quality, score_quality, "int", 1, 0.5, lambda score: score > 0.5),
        (fit_toxicity, score_toxicity, "int", 0, 0.0, lambda score: score < 0.5),
        (
            fit_languages,
            identify_languages,
            "string",
            "fi",
            0.0,
            lambda score: score > 0.5,
        ),
    ],
)
def test_models_handle_unlabelled_and_single_class_training_data(
    spark, fit, apply, kind, label, without, with_one
):
    docs = make_corpus(spark, [prose(Random(seed)) for seed in range(6)])
    assert column(
        apply(docs, fit(docs, labels(spark, [None], kind))), "score"
    ) == pytest.approx([without] * 6)
    assert all(
        map(
            with_one,
            column(apply(docs, fit(docs, labels(spark, [label] * 6, kind))), "score"),
        )
    )


def collect_feature_sample(docs, doc_labels, size, **options):
    return sample_features(
        docs, doc_labels, size, lambda texts: [texts], "copy string", **options
    ).to_pydict()


def test_sample_respects_both_size_limits_and_is_independent_of_partitioning(
    spark, cluster_like
):
    texts = ["x" * 1_000, *(f"{number:010}" for number in range(200))]
    samples = [
        collect_feature_sample(
            make_corpus(session, texts).repartition(num_partitions),
            labels(session, [1] * 201),
            size,
        )["copy"]
        for session, num_partitions, size in [
            (spark, 1, SampleSize(30, 999)),
            (cluster_like, 7, SampleSize(201, 200)),
        ]
    ]
    assert len(samples[0]) in (29, 30) and samples[0][:20] == samples[1]


def test_balanced_sample_includes_rare_labels_and_removes_duplicates(spark):
    docs = make_corpus(spark, [*map(str, range(300)), "copy", "copy", None])
    doc_labels = labels(spark, ["common"] * 300 + ["rare"] * 3, "string")
    doc_labels = doc_labels.union(
        make_df(
            spark,
            "doc_id bigint, label string",
            [(None, "other"), (999, "other"), (0, None)],
        )
    )
    sample = collect_feature_sample(
        docs.union(docs),
        doc_labels.union(doc_labels),
        SampleSize(10, 999),
        balanced=True,
    )
    assert sorted(sample["label"]) == ["common"] * 7 + ["rare"]

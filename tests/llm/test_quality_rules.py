"""Test text statistics against SQL and hand-computed values, and the label model against votes of known accuracy."""

import math
import random
import re

import pytest

from tests.comparison import assert_matches_sql, get_formatted_plan, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_rows_preserved,
    create_edge_case_docs,
    documents,
    junk,
    prose,
)
from trackyard.llm import quality_rules, queries
from trackyard.llm.quality_rules import (
    Rule,
    fit_label_model,
    judge_quality,
    measure_texts,
)


def get_keep_flags(spark, texts) -> list[bool]:
    stats_df = measure_texts(documents(spark, texts))
    return [
        row.kept
        for row in judge_quality(stats_df, fit_label_model(stats_df))
        .orderBy("doc_id")
        .collect()
    ]


def test_text_stats_match_hand_computed_values(spark):
    stats_df = measure_texts(
        documents(spark, ["a b c\n \na b c\nA b\tc <é\u00a0> a b\n \na b c\r"])
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert rows_of(stats_df, *count_cols) == [(15, 18, 2, 1, 9)]


def test_text_stats_match_sql(spark, small_tables, tmp_path):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a\n",
        "b ",
        "b\x01 ",
        "1 ",
        "10 ",
        "| ",
        "\n",
        "é\t",
        "\U0001f600 ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=length)) for length in range(120)),
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for data_dir in (small_tables, str(tmp_path)):
        stats_df = queries.quality_verdicts(spark, data_dir).drop("kept", "quality")
        assert_matches_sql(stats_df, queries.TEXT_COUNTS_SQL, data_dir)


def test_counts_all_repeated_words_in_very_long_text(spark):
    assert rows_of(
        measure_texts(documents(spark, ["a b " * 200_000 + "c"])), "n_repeat_words"
    ) == [(400_000,)]


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = random.Random(2)
    accuracies = [0.95, 0.85, 0.75, 0.65, 0.55]

    def sample_votes():
        label = 1 if rng.random() < 0.7 else -1
        return [
            (label if rng.random() < accuracy else -label) * (rng.random() < 0.8)
            for accuracy in accuracies
        ]

    rules = [Rule(name, f"{name} > 0", f"{name} < 0") for name in "abcde"]
    model = fit_label_model(
        spark.createDataFrame([sample_votes() for _ in range(20_000)], list("abcde")),
        rules,
    )
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.04)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.04)


def reference_posteriors(votes: list[list[int]]) -> list[float]:
    """Compute posteriors by per-document expectation-maximisation, without vote pattern grouping or log space."""

    def smooth_rate(successes: float, total: float) -> float:
        pseudocount = quality_rules._PRIOR_TEXTS
        return (successes + pseudocount * quality_rules._PRIOR_ACCURACY) / (
            total + pseudocount
        )

    def estimate_accuracy(weights: list[float], rule_votes: tuple, label: int) -> float:
        return smooth_rate(
            *(
                sum(w for w, v in zip(weights, rule_votes) if v in labels)
                for labels in ([label], [1, -1])
            )
        )

    p_good = [0.95 * 0.4 ** row.count(-1) for row in votes]
    for _ in range(200):
        prior, p_bad = smooth_rate(sum(p_good), len(p_good)), [1 - p for p in p_good]
        acc_good = [estimate_accuracy(p_good, column, 1) for column in zip(*votes)]
        acc_bad = [
            max(estimate_accuracy(p_bad, column, -1), 1 - a)
            for column, a in zip(zip(*votes), acc_good)
        ]
        joint_good = [
            prior * math.prod({1: a, 0: 1, -1: 1 - a}[v] for a, v in zip(acc_good, row))
            for row in votes
        ]
        joint_bad = [
            (1 - prior)
            * math.prod({-1: a, 0: 1, 1: 1 - a}[v] for a, v in zip(acc_bad, row))
            for row in votes
        ]
        p_good = [good / (good + bad) for good, bad in zip(joint_good, joint_bad)]
    return p_good


def test_posteriors_match_reference_and_threshold_is_inclusive(spark):
    rng = random.Random(3)
    votes = [
        rng.choices([1, 0, -1], [8, 2, 1] if doc_id % 3 else [1, 2, 6], k=4)
        for doc_id in range(300)
    ]
    rows = [(doc_id, 60, 0, *doc_votes) for doc_id, doc_votes in enumerate(votes)]
    stats_df = spark.createDataFrame(
        rows, ["doc_id", "n_words", "n_repeat_words", *"abcd"]
    )
    model = fit_label_model(
        stats_df, [Rule(name, f"{name} > 0", f"{name} < 0") for name in "abcd"]
    )
    posteriors = [
        row.quality for row in sorted(judge_quality(stats_df, model).collect())
    ]
    assert posteriors == pytest.approx(reference_posteriors(votes), abs=1e-5)
    thresholds = posteriors[0], math.nextafter(posteriors[0], 1)
    assert [
        min(judge_quality(stats_df, model, threshold).collect()).kept
        for threshold in thresholds
    ] == [True, False]


def test_rejects_junk_but_keeps_document_failing_one_rule(spark):
    with_repeated_lines = prose(7) + "\nOh la." * 5
    texts = [*map(prose, range(80)), with_repeated_lines, *map(junk, range(16))]
    assert get_keep_flags(spark, texts) == [True] * 81 + [False] * 16


def test_rejects_only_base_filter_failures_in_clean_corpus(spark):
    assert (
        get_keep_flags(spark, [prose(n_words, n_words) for n_words in range(48, 120)])
        == [False] * 2 + [True] * 70
    )


def test_scores_edge_cases_and_empty_input_without_python_udf_or_shuffle(spark):
    docs = create_edge_case_docs(spark, "N_WORDS", "kept", "quality", "lines", "tagged")
    stats_df = measure_texts(docs)
    scored_df = judge_quality(stats_df, fit_label_model(stats_df))
    assert_rows_preserved(scored_df, docs)
    assert rows_of(scored_df.filter("kept"), "doc_id") == [(20,)] * 3 + [(None,)]
    assert not re.search("Exchange|EvalPython|Arrow", get_formatted_plan(scored_df))
    assert judge_quality(
        stats_df.limit(0), fit_label_model(stats_df.limit(0))
    ).isEmpty()

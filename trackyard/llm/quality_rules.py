"""Heuristic quality rules in pure Spark SQL, combined by weak supervision.

Each rule votes good, votes bad or abstains. Expectation-maximisation (Dawid and Skene, 1979) estimates each rule's
accuracy on good and bad texts from agreement between rules, without labels. Texts are then classified by their
posterior probability of being good, rather than by passing or failing any single rule.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    concat_ws,
    exp,
    expr,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

GOOD, ABSTAIN, BAD = 1, 0, -1
MIN_WORDS = 50

_NOT_SPACE = r"[^\x20\x09-\x0D]"
# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and a in is that have with for "
    "der die das und ist den mit von zu ein "
    "le la les de des et un une est que "
    "el los las y en del por con"
).split()

# The prior accuracy of every rule, and the strength of that prior as a pseudo-count of texts.
_PRIOR_ACCURACY = 0.85
_PRIOR_TEXTS = 4.0


@dataclass(frozen=True)
class Rule:
    """A labelling rule defined by two SQL predicates on ``measure_texts`` columns. Abstains if neither matches."""

    name: str
    good_if: str
    bad_if: str

    def vote(self) -> Column:
        return (
            when(expr(self.bad_if), BAD)
            .when(expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "n_symbols < 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    Rule(
        "repeated_phrases",
        "n_repeat_words < 0.15 * n_words",
        "n_repeat_words > 0.5 * n_words",
    ),
    Rule(
        "repeated_lines",
        "n_lines > 2 AND n_dup_lines = 0",
        "n_dup_lines > 0.3 * n_lines",
    ),
    Rule(
        "varied_words",
        "n_distinct_words > 0.45 * n_words",
        "n_distinct_words < 0.2 * n_words",
    ),
    Rule("capitals", "n_capitals < 0.15 * n_letters", "n_capitals > 0.5 * n_letters"),
    Rule("letters", "n_letters > 0.9 * word_chars", "n_letters < 0.75 * word_chars"),
    Rule(
        "letterless_words",
        "n_letterless_words < 0.05 * n_words",
        "n_letterless_words > 0.2 * n_words",
    ),
    Rule(
        "punctuation", "n_punctuation < 0.4 * n_words", "n_punctuation > 0.5 * n_words"
    ),
    Rule(
        "stop_words",
        "n_stop_words >= 5",
        f"n_stop_words < 2 AND n_words >= {MIN_WORDS}",
    ),
    Rule(
        "word_length",
        "word_chars > 3.5 * n_words AND word_chars < 7 * n_words",
        "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good texts, and each rule's accuracy on good and bad texts."""

    rules: tuple[Rule, ...]
    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def evidence(self) -> list[tuple[float, float, float]]:
        """Return each rule's log-likelihood ratios (good vs. bad) for a bad vote, an abstention and a good vote."""
        return [
            (
                math.log((1 - sensitivity) / specificity),
                0.0,
                math.log(sensitivity / (1 - specificity)),
            )
            for sensitivity, specificity in zip(
                self.accuracy_on_good, self.accuracy_on_bad
            )
        ]

    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))


def measure_texts(docs: DataFrame) -> DataFrame:
    """Add the count columns used by the rules, in a single scan. Words are split on ASCII whitespace.

    ``n_repeat_words`` counts the words covered by any trigram that occurs more than once, and ``n_dup_lines``
    counts the non-blank lines that duplicate an earlier line. All counts are 0 for null or empty text.
    All rows are preserved, including duplicates, and existing columns with the same names are replaced.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    letters = col("letters")
    parsed_df = docs.select(
        struct("*").alias("row"), coalesce(text.cast("string"), lit("")).alias("text")
    )
    parsed_df = parsed_df.withColumns(
        {
            "words": regexp_extract_all(text, lit(_NOT_SPACE + "+"), 0),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(_NOT_SPACE)),
            "letters": regexp_replace(text, r"\P{L}+", ""),
        }
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": _count_characters(text, "#*$%&|<>"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": size("repeated"),
        "n_lines": size(lines),
        "n_distinct_words": size("vocabulary"),
        "n_stop_words": size(array_intersect("vocabulary", lit(STOP_WORDS))),
        "n_letters": length(letters),
        "n_capitals": _count_characters(letters, r"\p{Lu}"),
        "n_punctuation": _count_characters(text, r"\p{Punct}"),
        "n_letterless_words": regexp_count(text, lit(r"(?<!\S)[^\s\p{L}]++(?!\S)")),
    }
    metrics_df = _with_repeated_positions(
        parsed_df.withColumn("vocabulary", array_distinct(words))
    )
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in counts
    ]
    return metrics_df.select(
        *passthrough_cols,
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    )


def fit_label_model(
    metrics_df: DataFrame, rules: Sequence[Rule] = RULES, max_steps: int = 200
) -> LabelModel:
    """Estimate the rules' accuracies from their votes on all rows of ``metrics_df``.

    Spark aggregates the corpus into counts per vote pattern, which are sufficient statistics for the estimate;
    there are at most ``3 ** len(rules)`` patterns. Rules are constrained to be no worse than chance, which prevents
    label switching. Empty input returns the priors.
    """
    patterns_df = metrics_df.groupBy(
        *(rule.vote().alias(f"vote_{i}") for i, rule in enumerate(rules))
    ).count()
    patterns = np.array(sorted(patterns_df.collect()), np.int64).reshape(
        -1, len(rules) + 1
    )
    votes, counts = patterns[:, :-1], patterns[:, -1]

    def fit_accuracies(weights: np.ndarray, correct_vote: int) -> tuple[float, ...]:
        n_correct = weights @ (votes == correct_vote)
        n_votes = weights @ (votes != ABSTAIN)
        return tuple(
            (
                (n_correct + _PRIOR_TEXTS * _PRIOR_ACCURACY) / (n_votes + _PRIOR_TEXTS)
            ).tolist()
        )

    p_good = 0.95 * 0.4 ** (votes == BAD).sum(axis=1)
    for _ in range(max_steps):
        sensitivity, specificity = fit_accuracies(
            counts * p_good, GOOD
        ), fit_accuracies(counts * (1 - p_good), BAD)
        specificity = tuple(
            max(spec, 1 - sens) for spec, sens in zip(specificity, sensitivity)
        )
        class_prior = (counts @ p_good + _PRIOR_TEXTS * _PRIOR_ACCURACY) / (
            counts.sum() + _PRIOR_TEXTS
        )
        model = LabelModel(tuple(rules), float(class_prior), sensitivity, specificity)

        log_ratios = np.array(model.evidence())[np.arange(len(rules)), votes - BAD]
        prev_p_good = p_good
        p_good = 1 / (1 + np.exp(-model.prior_log_odds() - log_ratios.sum(axis=1)))
        if np.allclose(p_good, prev_p_good, rtol=0, atol=1e-7):
            break
    return model


def judge_quality(
    metrics_df: DataFrame, model: LabelModel, threshold: float = 0.5
) -> DataFrame:
    """Add the ``base_failed`` flag, the posterior probability ``quality`` and the ``kept`` flag.

    Regardless of the rule votes, a text fails the base check if it is null, has fewer than 50 words, or has over half
    of its words in repeated trigrams. Any other text is marked as kept if ``quality >= threshold``. All rows are
    preserved, empty input yields empty output, and existing columns with these three names are replaced.
    """
    log_odds = lit(model.prior_log_odds())
    for rule, log_ratios in zip(model.rules, model.evidence()):
        log_odds += lit(list(log_ratios))[rule.vote() - BAD]
    base_failed = (col("n_words") < MIN_WORDS) | (
        2 * col("n_repeat_words") > col("n_words")
    )
    scored_df = metrics_df.withColumns(
        {"base_failed": base_failed, "quality": 1 / (1 + exp(-log_odds))}
    )
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= threshold)
    )


def _count_characters(text: Column, char_class: str) -> Column:
    return length(regexp_replace(text, f"[^{char_class}]+", ""))


def _with_repeated_positions(parsed_df: DataFrame) -> DataFrame:
    """Add ``repeated``, the positions of the words covered by repeated trigrams.

    Each trigram is suffixed with its position, then sorted so that duplicates are adjacent. This takes
    O(n log n) time for n words, regardless of how often a trigram repeats.
    """
    words, trigrams = col("words"), col("windows")
    indexed_trigrams = transform(
        F.slice(words, 3, size(words)),
        lambda third_word, i: concat_ws(
            " ", words[i], words[i + 1], third_word, i.cast("string")
        ),
    )
    duplicates = F.filter(
        "tagged",
        lambda _, i: (trigrams[i] == get(trigrams, i - 1))
        | (trigrams[i] == get(trigrams, i + 1)),
    )
    starts = transform(
        duplicates, lambda trigram: substring_index(trigram, " ", -1).cast("int")
    )
    word_positions = flatten(
        transform(starts, lambda start: array(start, start + 1, start + 2))
    )
    return (
        parsed_df.withColumn("tagged", sort_array(indexed_trigrams))
        .withColumn(
            "windows",
            transform("tagged", lambda trigram: substring_index(trigram, " ", 3)),
        )
        .withColumn("repeated", array_distinct(word_positions))
    )

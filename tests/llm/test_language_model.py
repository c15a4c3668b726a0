"""Test trie lookups against Python collections, and scores against a reference trigram model."""

import bisect
import math
import random
import time
from collections import Counter, defaultdict
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_rows_preserved,
    create_edge_case_docs,
    documents,
)
from trackyard.llm import queries
from trackyard.llm.bundles import BundleCodec
from trackyard.llm.language_model import (
    ModelSettings,
    RoutingSettings,
    fit_language_model,
    load_language_model,
)
from trackyard.llm.ngram_trie import END, Smoothing, row_keys
from trackyard.llm.structures.elias_fano import MISSING, EliasFano, TrieLevel
from trackyard.llm.text_scores import score_texts

MULTI_SHARD_SETTINGS = ModelSettings(numbered_words=40, shard_tokens=1500)


def chatter(seed: int, words: int = 60) -> str:
    """Generate text with heavily skewed word frequencies, where many words are determined by the previous two."""
    rng, word_ids = random.Random(seed), [1, 1]
    while len(word_ids) < words:
        word_ids.append(
            (word_ids[-1] + 2 * word_ids[-2]) % 9
            if rng.random() < 0.5
            else int(rng.paretovariate(0.6))
        )
    return " ".join(f"{rng.choice('wW')}{word_id}" for word_id in word_ids)


TRAINING_TEXTS = [*map(chatter, range(150)), None, ""]
EVAL_TEXTS = [
    *map(chatter, range(1000, 1030)),
    *EDGE_CASE_TEXTS,
    chatter(1),
    chatter(2000, 40_000),
]


def tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), None]


class ReferenceModel:
    """Dictionary-based trigram model without word IDs, partitioning, sharding or quantisation."""

    def __init__(self):
        self.counts = Counter(
            token for text in TRAINING_TEXTS for token in tokenize(text)
        )
        self.following = defaultdict(Counter)
        for context, word in (
            trigram for text in TRAINING_TEXTS for trigram in self.steps(text)
        ):
            self.following[context][word] += 1
            self.following[context[1:]][word] += 1
        self.denominator = self.counts.total() + 0.5 * (len(self.counts) + 1)

    def steps(self, text):
        tokens = tokenize(text)
        return zip(zip([None, None, *tokens], [None, *tokens]), tokens)

    def probability(self, context, word):
        if not context:
            return (self.counts[word] + 0.5) / self.denominator
        next_counts, (discount, strength) = (
            self.following[context],
            Smoothing()[2 * len(context) - 2 :][:2],
        )
        backoff = (strength + discount * len(next_counts)) * self.probability(
            context[1:], word
        )
        return (max(next_counts[word] - discount, 0) + backoff) / (
            next_counts.total() + strength
        )

    def scores(self, text):
        tokens = tokenize(text)
        base_score = sum(math.log10(self.probability((), token)) for token in tokens)
        score = sum(
            math.log10(self.probability(*trigram)) for trigram in self.steps(text)
        )
        return (
            len(tokens),
            sum(token in self.counts for token in tokens),
            base_score,
            score,
        )


@pytest.fixture(scope="module")
def plain_scores():
    model = ReferenceModel()
    for context in [(None, None), (b"w1", b"w1"), (b"never seen", b"w2")]:
        assert sum(
            model.probability(context, word) for word in [*model.counts, b"never seen"]
        ) == pytest.approx(1)
    return np.array([model.scores(text) for text in EVAL_TEXTS])


def score_eval_texts(spark, model) -> np.ndarray:
    return np.array(sorted(score_texts(documents(spark, EVAL_TEXTS), model).collect()))[
        :, 1:
    ]


@pytest.fixture(scope="module")
def sharded(spark, tmp_path_factory):
    return fit_language_model(
        documents(spark, TRAINING_TEXTS),
        str(tmp_path_factory.mktemp("model") / "new"),
        MULTI_SHARD_SETTINGS,
    )


@given(
    st.lists(
        st.integers(0, 50) | st.integers(0, 2**45),
        min_size=1,
        max_size=300,
        unique=True,
    ).map(sorted)
)
@settings(deadline=None)
def test_elias_fano_round_trip_and_search(values):
    encoded = EliasFano.of(np.array(values))
    targets = np.array([*values, *(value // 2 for value in values)])
    assert encoded.at(np.arange(len(values))).tolist() == values
    expected = [
        bisect.bisect_left(values, value) if value in values else MISSING
        for value in targets
    ]
    assert (
        encoded.find(
            targets, np.zeros_like(targets), np.full_like(targets, len(values))
        ).tolist()
        == expected
    )


@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(0, 9)), unique=True).map(sorted)
)
@settings(deadline=None)
def test_trie_level_child_lookup_is_scoped_to_parent(children):
    level = TrieLevel.of(
        *np.array(children, np.int64).reshape(-1, 2).T,
        np.zeros(len(children), np.int64),
        6,
    )
    lookups = [
        (parent, label) for parent in range(MISSING, 6) for label in range(MISSING, 12)
    ]
    nodes, ranks = level.children(*np.array(lookups).T)
    assert nodes.tolist() == [
        children.index(pair) if pair in children else MISSING for pair in lookups
    ]
    sibling_ranks = [
        sum(other[0] == pair[0] and other < pair for other in children)
        for pair in lookups
    ]
    assert ranks.tolist() == np.where(nodes == MISSING, MISSING, sibling_ranks).tolist()


@given(
    st.lists(
        st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 3), max_size=20),
        min_size=1,
        max_size=4,
    )
)
@settings(deadline=None)
def test_bundle_codec_round_trips_int64_columns(columns):
    codec = BundleCodec()
    packed = codec.pack(*(np.array(column, np.int64) for column in columns))
    assert [column.tolist() for column in codec.unpack(packed)] == columns


@pytest.mark.parametrize(
    "sizes",
    [ModelSettings(), MULTI_SHARD_SETTINGS],
    ids=["one shard", "split contexts and rare words"],
)
def test_scores_match_reference_model_with_fine_quantisation(
    spark, output, plain_scores, sizes
):
    model = fit_language_model(
        documents(spark, TRAINING_TEXTS),
        output,
        replace(sizes, smoothing=Smoothing(steps=2**36)),
    )
    assert score_eval_texts(spark, model) == pytest.approx(plain_scores, rel=1e-9)


@pytest.mark.parametrize(
    ("numbered_words", "shard_tokens"),
    [(0, 200), (10**6, 1500), (40, 20_000), (0, 10**6)],
)
def test_scores_are_independent_of_sharding_and_word_ids(
    spark, sharded, output, numbered_words, shard_tokens
):
    model_settings = ModelSettings(
        numbered_words=numbered_words, shard_tokens=shard_tokens
    )
    model = fit_language_model(documents(spark, TRAINING_TEXTS), output, model_settings)
    actual = score_eval_texts(spark, model)
    expected = score_eval_texts(spark, sharded)
    assert (
        actual == pytest.approx(expected)
        and actual[:, -1].tolist() == expected[:, -1].tolist()
    )


def test_rare_word_phrase_scores_higher_in_training_order(spark, output):
    training_docs = documents(spark, [*TRAINING_TEXTS, *["cuica agogo pandeiro"] * 2])
    model = fit_language_model(training_docs, output, ModelSettings(numbered_words=5))
    phrases = documents(spark, ["cuica agogo pandeiro", "pandeiro agogo cuica"])
    forward, backward = sorted(score_texts(phrases, model).collect())
    assert (
        forward.base_score == backward.base_score and forward.score > backward.score + 5
    )


def test_row_keys_preserve_equality_and_order_for_rows_wider_than_int64():
    rows = np.random.default_rng(1).choice([0, 1, 2**21, 2**22, 2**31], (500, 3))
    ranks = np.unique(row_keys(*rows.T), return_inverse=True)[1]
    assert (
        ranks.tolist()
        == np.unique(rows, axis=0, return_inverse=True)[1].ravel().tolist()
    )


def test_quantisation_error_is_at_most_three_half_steps_per_token(
    spark, sharded, plain_scores
):
    assert (
        sharded.unigrams.shards > 5
        and sharded.unigrams.distinct_rare > 100
        and sharded.unigrams.is_split(END)
    )
    token_counts, _, base_scores, scores = score_eval_texts(spark, sharded).T
    assert (
        np.abs(scores - plain_scores[:, -1]) <= token_counts * 1.5 / Smoothing().steps
    ).all()
    assert scores == pytest.approx(plain_scores[:, -1], rel=0.002, abs=0.02)
    assert scores[-1] > 0.9 * base_scores[-1]


def test_scores_are_unchanged_by_small_blocks_multi_hop_routing_and_reload(
    spark, sharded, output
):
    docs = documents(spark, EVAL_TEXTS)
    routing = RoutingSettings(block_bytes=3000, max_receivers=2)
    assert routing.strides(sharded.unigrams.shards) == [4, 2, 1]
    fit_language_model(
        documents(spark, TRAINING_TEXTS), output, MULTI_SHARD_SETTINGS, routing
    )
    scored = score_texts(
        docs.repartition(3), load_language_model(spark, output), routing=routing
    )
    assert rows_of(scored) == rows_of(score_texts(docs, sharded))


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir.getPath()).glob("*/shuffle_*.data")
    }


def assert_no_new_shuffle_files(spark, files_before: set[Path]) -> None:
    """Assert that no new shuffle files remain, polling briefly because Spark deletes them asynchronously."""
    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - files_before


def test_fit_cleans_up_shuffle_files(spark, output):
    files_before = list_shuffle_files(spark)
    fit_language_model(documents(spark, TRAINING_TEXTS), output, MULTI_SHARD_SETTINGS)
    assert_no_new_shuffle_files(spark, files_before)


def test_rare_words_do_not_trigger_extra_scan(spark, output):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    docs = documents(spark, TRAINING_TEXTS)
    model = fit_language_model(
        docs.mapInArrow(count_rows, docs.schema), output, MULTI_SHARD_SETTINGS
    )
    expected_scans = 3  # One each for end tokens, words and trigrams.
    assert model.unigrams.distinct_rare and rows_read.value == expected_scans * len(
        TRAINING_TEXTS
    )


def test_multi_hop_lookups_keep_one_shuffle_round_on_disk(spark, sharded):
    docs = documents(spark, [chatter(seed, 2000) for seed in range(150)]).coalesce(1)

    def score_and_measure_shuffle(routing):
        files_before = list_shuffle_files(spark)
        scored = score_texts(docs, sharded, routing=routing)
        assert_no_new_shuffle_files(spark, files_before)
        return rows_of(scored), sum(
            file.stat().st_size for file in list_shuffle_files(spark) - files_before
        )

    direct_scores, direct_bytes = score_and_measure_shuffle(RoutingSettings())
    multi_hop_scores, multi_hop_bytes = score_and_measure_shuffle(
        RoutingSettings(max_receivers=2)
    )
    assert (
        multi_hop_scores == direct_scores and 0 < multi_hop_bytes < 1.5 * direct_bytes
    )


def test_handles_edge_case_rows_and_empty_tables(spark, sharded, output):
    docs = create_edge_case_docs(spark, "SCORE", "shard", "block")
    scored = score_texts(docs, sharded, keep=docs.columns)
    assert_rows_preserved(scored, docs)
    assert len(set(rows_of(scored, "text", "score"))) == len(set(rows_of(docs, "text")))
    assert score_texts(docs.limit(0), sharded).isEmpty()
    empty_model_scores = score_texts(docs, fit_language_model(docs.limit(0), output))
    assert set(rows_of(empty_model_scores, "n_known", "base_score", "score")) == {
        (0, 0.0, 0.0)
    }


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, small_tables):
    scored = queries.language_model_scores(spark, small_tables).toPandas()
    held_out = scored[scored.held_out]
    train = scored[~scored.held_out]
    assert (
        held_out.score.sum() > held_out.base_score.sum()
        and (train.n_known == train.n_tokens).all()
    )
    assert set(scored.train_tokens) == {train.n_tokens.sum()}

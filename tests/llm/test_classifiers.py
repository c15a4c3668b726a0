"""Test the toxicity and quality classifiers on held-out texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, collect_list, concat_ws

from tests.llm.corpus import (
    assert_rows_preserved,
    create_edge_case_docs,
    documents,
    create_docs_with_ids,
    junk,
    prose,
)
from trackyard.llm import quality_network, queries, toxicity
from trackyard.llm.quality_network import (
    NetworkSettings,
    QualityNetwork,
    fit_quality_network,
    score_quality,
)
from trackyard.llm.toxicity import FtrlSettings, fit_toxicity, score_toxicity
from trackyard.llm.training import balanced_sample, fit_in_one_task

LABEL_SCHEMA = "doc_id bigint, label int"


def make_comment(seed: int) -> str:
    """Generate a comment. Odd seeds are toxic, containing an inflected insult or a skip-gram of two harmless words."""
    words = prose(seed, 60).split()
    rng = random.Random(seed)
    if seed % 4 == 1:
        words[rng.randrange(60)] = "Grumpf" + rng.choice(words)
    elif seed % 4 == 3:
        words[20], words[22] = "go", "away"
    else:
        words[20], words[40] = "go", "away"
    return " ".join(words)


@pytest.fixture(scope="module")
def toxicity_model(spark):
    labels = create_docs_with_ids(
        spark, [(doc_id, doc_id % 2) for doc_id in range(400)], LABEL_SCHEMA
    )
    return fit_toxicity(
        documents(spark, [make_comment(seed) for seed in range(400)]),
        labels,
        FtrlSettings(updates=8000),
    )


@pytest.fixture(scope="module")
def network(spark):
    texts = [prose(seed) if seed % 3 else junk(seed) for seed in range(150)]
    labels = create_docs_with_ids(
        spark, [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(150)], LABEL_SCHEMA
    )
    return fit_quality_network(
        documents(spark, texts), labels, NetworkSettings(steps=200)
    )


def scores(scored_df) -> list[float]:
    return [row.score for row in scored_df.orderBy("doc_id").collect()]


def test_toxicity_model_learns_stems_and_skip_grams_with_sparse_weights(
    spark, toxicity_model
):
    held_out_df = documents(spark, [make_comment(seed) for seed in range(1000, 1100)])
    assert [
        score >= 0.7 for score in scores(score_toxicity(held_out_df, toxicity_model))
    ] == [False, True] * 50
    assert 0 < len(toxicity_model.weights) < 100 and toxicity_model.weights.all()


def test_toxicity_scores_full_text_without_crossing_document_boundaries(
    spark, toxicity_model
):
    long_text = prose(1, 200_000)
    texts = [long_text, long_text + " grumpfig" * 2000, "we go", "far away", "far away"]
    clean, toxic, _, after_go, baseline = scores(
        score_toxicity(documents(spark, texts).coalesce(1), toxicity_model)
    )
    assert max(clean, 0.99) < toxic and after_go == baseline


def reference_block_features(text: str, block_words: int = 128) -> list[Counter]:
    """Return the unhashed feature counts for each block, capped at three."""
    words = re.findall(r"\w+", text.lower())
    blocks = [Counter() for _ in words[::block_words] or [None]]
    for i, word in enumerate(words):
        blocks[i // block_words].update(
            (length, word[:length]) for length in (None, 4, 5, 6)
        )
        patterns = (
            pattern
            for pattern in [(0, 1), (0, 1, 2), (0, 2), (0, 3)]
            if i + pattern[-1] < len(words)
        )
        blocks[i // block_words].update(
            (pattern, *(words[i + offset] for offset in pattern))
            for pattern in patterns
        )
    return [
        Counter({name: min(count, 3) for name, count in block.items()})
        for block in blocks
    ]


class ReferenceFtrl:
    """Reference implementation of the FTRL-Proximal paper's algorithm, using dictionaries of unhashed features."""

    def __init__(self, texts: list[str], labels: list[int], settings: FtrlSettings):
        self.settings = settings
        self.z = Counter()
        self.n = Counter()
        doc_features = [reference_block_features(text, 10**9)[0] for text in texts]
        doc_freq = Counter(name for features in doc_features for name in features)
        clean, toxic = counts_by_label = Counter(), Counter()
        for features, label in zip(doc_features, labels):
            counts_by_label[label].update(
                {name: count for name, count in features.items() if doc_freq[name] >= 3}
            )
        base_ratio = (toxic.total() + 1) / (clean.total() + 1)
        ratios = {
            name: (toxic[name] + 2) / (clean[name] * base_ratio + 2) for name in toxic
        }
        self.values = Counter(
            {name: math.log(ratio) ** 2 for name, ratio in ratios.items() if ratio > 1}
        )
        self.values["bias"] = 4

        rng = np.random.default_rng(0)
        for i in np.concatenate(
            [rng.permutation(len(texts)) for _ in range(settings.updates // len(texts))]
        ):
            score, window = self.worst(texts[i])
            error = (score - labels[i]) * len(labels) / (2 * labels.count(labels[i]))
            for name, count in window.items():
                gradient = error * self.values[name] * count
                n = self.n[name]
                self.z[name] += gradient - (
                    (n + gradient**2) ** 0.5 - n**0.5
                ) / settings.alpha * self.weight(name)
                self.n[name] += gradient**2

    def weight(self, name) -> float:
        z, settings = self.z[name], self.settings
        if abs(z) <= settings.l1 or (z > 0 and name != "bias"):
            return 0
        learning_rate = settings.alpha / (settings.beta + self.n[name] ** 0.5)
        return -(z - math.copysign(settings.l1, z)) / (1 / learning_rate + settings.l2)

    def worst(self, text: str) -> tuple[float, Counter]:
        blocks = reference_block_features(text)
        windows = [
            sum(blocks[i : i + 2], Counter(["bias"]))
            for i in range(max(1, len(blocks) - 1))
        ]
        logits = [
            sum(self.weight(name) * self.values[name] for name in window.elements())
            for window in windows
        ]
        return 1 / (1 + math.exp(-max(logits))), windows[np.argmax(np.round(logits, 9))]


def test_toxicity_scores_match_reference_ftrl(spark):
    texts = [
        f"{prose(500 + seed, seed % 5 * 70)} {make_comment(seed)}" for seed in range(60)
    ]
    labels = [seed % 2 for seed in range(40)]
    settings = FtrlSettings(l1=4, updates=160)
    model = toxicity._fit(
        settings, pa.record_batch({"text": texts[:40], "label": labels})
    )
    reference = ReferenceFtrl(texts[:40], labels, settings)
    assert len(model.weights) > 3
    assert scores(score_toxicity(documents(spark, texts), model)) == pytest.approx(
        [reference.worst(t)[0] for t in texts]
    )


def test_toxic_text_is_detected_when_padded_with_clean_text(spark, medium_tables):
    docs = queries.load_corpus_table(spark, medium_tables, "documents").where(
        queries.is_held_out(3)
    )
    model = queries.toxicity_model(spark, medium_tables)
    flagged = [
        row.text for row in score_toxicity(docs, model).where("score >= 0.7").collect()
    ]
    padded = [
        f"{prose(i, 5000 + 7 * i)} {text} {prose(1, 5000)}"
        for i, text in enumerate(flagged)
    ]
    *padded_scores, clean_score = scores(
        score_toxicity(documents(spark, [*padded, prose(1, 10_000)]), model)
    )
    assert (
        len(flagged) > 10
        and np.mean(np.array(padded_scores) >= 0.7) >= 0.9
        and clean_score < 0.7
    )


@pytest.mark.parametrize(
    "threshold", [queries.TOXICITY_THRESHOLD, queries.QUALITY_THRESHOLD]
)
def test_prediction_threshold_is_inclusive(spark, threshold):
    scored_df = create_docs_with_ids(
        spark,
        [(0, math.nextafter(threshold, 0)), (1, threshold)],
        "doc_id bigint, score double",
    )
    assert [
        row.predicted
        for row in sorted(queries._select_predictions(scored_df, threshold).collect())
    ] == [0, 1]


def test_clean_text_much_longer_than_training_texts_is_not_flagged(
    spark, medium_tables
):
    docs, labels = (
        queries.load_corpus_table(spark, medium_tables, name)
        for name in ("documents", "labels")
    )
    clean_df = docs.join(labels, "doc_id").where(
        queries.is_held_out(3) & (col("toxic") == 0)
    )
    concatenated_df = clean_df.agg(concat_ws("\n", collect_list("text")).alias("text"))
    assert (
        score_toxicity(concatenated_df, queries.toxicity_model(spark, medium_tables))
        .first()
        .score
        < 0.7
    )


def test_toxicity_model_generalizes_from_few_positive_examples(spark, medium_tables):
    labels = queries.load_corpus_table(spark, medium_tables, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, medium_tables)
        .where("held_out")
        .join(labels, "doc_id")
    )
    flag_rate_by_label = dict(held_out_df.groupBy("toxic").avg("predicted").collect())
    assert flag_rate_by_label[1] > 0.75 and flag_rate_by_label[0] < 0.02


def test_quality_network_separates_held_out_junk_from_prose(spark, network):
    held_out_df = documents(
        spark,
        [make_text(seed) for seed in range(500, 540) for make_text in (junk, prose)],
    )
    assert [score >= 0.5 for score in scores(score_quality(held_out_df, network))] == [
        False,
        True,
    ] * 40


def random_network() -> QualityNetwork:
    rng = np.random.default_rng(1)
    return QualityNetwork(
        *(rng.normal(0, 0.3, shape) for shape in [(3, 258, 4), (9, 5), 5, 5, 1])
    )


@pytest.mark.parametrize("length", [0, 1, 255, 256, 257, 5000])
@pytest.mark.parametrize(
    "alphabet", [range(256), b"ab"], ids=["no echoes", "many echoes"]
)
def test_chunked_prediction_covers_each_window_once(length, alphabet):
    network = random_network()
    text = bytes(random.Random(length).choices(alphabet, k=length))
    repeat_offsets = {
        i for i in range(length - 7) if text[i : i + 8] in text[max(0, i - 32) : i + 7]
    }
    symbols = [
        *(256 if i in repeat_offsets else byte for i, byte in enumerate(text)),
        *[257] * 258,
    ]
    windows = range(256 * max(1, -(-length // 256)))
    activations = np.array(
        [
            sum(network.filters[tap, symbols[i + tap]] for tap in range(3))
            for i in windows
        ]
    )
    max_pooled = activations.reshape(-1, 256, 4).max(axis=1)
    chunk_lengths = [min(256, max(1, length - start)) for start in windows[::256]]
    features = [
        *np.average(max_pooled, 0, chunk_lengths),
        *max_pooled.max(axis=0),
        np.tanh(np.log((length + 1) / 256)),
    ]
    logit = (
        np.tanh(features @ network.hidden + network.hidden_bias) @ network.output
        + network.output_bias[0]
    )
    predicted = quality_network.predict(
        network, pa.array([text[:20], text, text[-20:]])
    )
    assert predicted[1] == pytest.approx(1 / (1 + np.exp(-logit)))


def test_gradients_match_finite_differences():
    network = random_network()
    texts = pa.array([prose(1), junk(2), ""])
    labels = np.array([1, 0, 1])

    def compute_loss(model):
        probability = quality_network.predict(model, texts)
        return -np.log(np.where(labels, probability, 1 - probability)).mean()

    for name, gradient in (
        quality_network.compute_gradients(network, texts, labels)._asdict().items()
    ):
        step = np.random.default_rng(2).normal(0, 1e-7, gradient.shape)
        plus, minus = (
            network._replace(**{name: getattr(network, name) + sign * step})
            for sign in (1, -1)
        )
        assert (compute_loss(plus) - compute_loss(minus)) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4, abs=0
        )


@pytest.mark.parametrize(
    ("score", "model"), [(score_toxicity, "toxicity_model"), (score_quality, "network")]
)
def test_edge_case_rows_get_valid_probabilities(spark, request, score, model):
    docs, model = create_edge_case_docs(spark, "SCORE"), request.getfixturevalue(model)
    assert_rows_preserved(score(docs, model), docs)
    text_scores = {tuple(row) for row in score(docs, model, ["text"]).collect()}
    assert len(dict(text_scores)) == len(text_scores) and all(
        0 <= value <= 1 for _, value in text_scores
    )
    assert dict(text_scores)[None] == dict(text_scores)[""]
    assert score(docs.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    ("fit", "score"),
    [(fit_toxicity, score_toxicity), (fit_quality_network, score_quality)],
)
@pytest.mark.parametrize(
    "labels",
    [[], [(0, 1), (1, None), (None, 0), (99, 0), (2, 7)]],
    ids=["none", "one class"],
)
def test_scores_default_to_half_when_a_class_is_missing(spark, fit, score, labels):
    docs = documents(spark, ["a", None, "c"])
    assert scores(
        score(docs, fit(docs, create_docs_with_ids(spark, labels, LABEL_SCHEMA)))
    ) == pytest.approx([0.5] * 3)


def test_training_on_edge_case_texts_yields_finite_parameters(spark):
    docs = create_edge_case_docs(spark, "label")
    labels = create_docs_with_ids(
        spark, [(doc_id, doc_id % 2) for doc_id in range(21)] * 2, LABEL_SCHEMA
    )
    assert np.isfinite(fit_toxicity(docs, labels, FtrlSettings(updates=50)).intercept)
    assert np.isfinite(
        fit_quality_network(docs, labels, NetworkSettings(steps=3)).filters
    ).all()


def test_training_sample_respects_row_and_byte_limits(spark):
    docs = documents(spark, [f"{doc_id:010d}" for doc_id in range(300)])
    sample_df = balanced_sample(
        docs, docs.select("doc_id", (col("doc_id") < 5).alias("label")), max_rows=40
    )
    assert dict(sample_df.groupBy("label").count().collect()) == {0: 20, 1: 5}
    assert fit_in_one_task(sample_df, lambda batch: [batch.num_rows], max_bytes=95) == [
        9
    ]


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_balanced_accuracy_meets_minimum(spark, medium_tables, query, label):
    scored_df = query(spark, medium_tables)
    assert (
        scored_df.schema.simpleString()
        == "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int>"
    )
    labels = queries.load_corpus_table(spark, medium_tables, "labels")
    held_out_pdf = scored_df.where("held_out").join(labels, "doc_id").toPandas()
    assert (held_out_pdf.predicted == held_out_pdf[label]).groupby(
        held_out_pdf[label]
    ).mean().mean() >= 0.8

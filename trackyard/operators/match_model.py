"""Predict whether a video matches the requested song, as an alternative to the fixed similarity threshold."""

from __future__ import annotations

import json
import math
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_except,
    array_intersect,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    from_json,
    lit,
    pmod,
    size,
    transform,
    try_divide,
    try_element_at,
)

from trackyard.algorithms.joins import skew_join
from trackyard.algorithms.ordering import with_running_total
from trackyard.functions.nulls import all_not_null
from trackyard.functions.numbers import holdout_split
from trackyard.functions.text import words
from trackyard.operators.match_quality import with_scores
from trackyard.sources.schemas import MATCH_MODEL
from trackyard.sources.tables import from_records

OVERLAP_FEATURES = (
    "similarity",
    "exact_subset",
    "wanted_covered",
    "found_covered",
    "has_first_word",
    "has_last_word",
)

_WORD_BUCKETS = 1 << 16
_REG_PARAM = 0.5


def build_match_examples(report: DataFrame) -> DataFrame:
    """Return the output of ``extract_match_features`` with the manual review ``label`` and holdout ``split``.

    Rows with the same search text are assigned to the same split to prevent train/test leakage.
    """
    first_row_ids = report.groupBy("texto_buscado").agg(
        F.min("row_id").alias("first_row_id")
    )
    split = holdout_split(col("checked_ok"), col("first_row_id")).alias("split")
    label = col("checked_ok").cast("double").alias("label")
    return extract_match_features(
        skew_join(report, first_row_ids, "texto_buscado"), split, label
    )


def extract_match_features(report: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Extract features for rows with both a search text and a title, keeping ``row_id`` and ``passthrough_cols``.

    The features are overlap metrics and the title's ``extra_words``, which help detect tutorials and karaoke tracks.
    """
    query_tokens = col("wanted")
    title_tokens = col("found")
    overlap_count = size(array_intersect(query_tokens, title_tokens))
    features = (
        col("similaridade") / 100,
        col("similaridade") == 100,
        try_divide(overlap_count, size(query_tokens)),
        try_divide(overlap_count, size(title_tokens)),
        array_contains(title_tokens, try_element_at(query_tokens, lit(1))),
        array_contains(title_tokens, try_element_at(query_tokens, lit(-1))),
    )
    return (
        with_scores(
            report.filter(all_not_null("texto_buscado", "titulo_video_encontrado"))
        )
        .withColumns(
            {
                "wanted": words(col("texto_buscado")),
                "found": words(col("titulo_video_encontrado")),
            }
        )
        .select(
            "row_id",
            *passthrough_cols,
            *(
                coalesce(value.cast("double"), lit(0.0)).alias(name)
                for name, value in zip(OVERLAP_FEATURES, features)
            ),
            array_except(title_tokens, query_tokens).alias("extra_words"),
        )
    )


class MatchModel(NamedTuple):
    """Logistic regression with one weight per overlap feature and one per hash bucket of the extra words."""

    intercept: float
    measures: dict[str, float]
    word_buckets: dict[int, float]

    @classmethod
    def fit(cls, examples: DataFrame) -> MatchModel:
        """Fit the model on the training split, falling back to the smoothed class prior if either class is absent."""
        training = examples.filter("split = 'train'").withColumn(
            "buckets", _word_buckets().cast("array<string>")
        )
        negatives, positives = training.agg(
            count_if(col("label") == 0), count_if(col("label") == 1)
        ).first()
        if not (negatives and positives):
            return cls(math.log((positives + 1) / (negatives + 1)), {}, {})

        # All words are hashed, but only buckets seen in training become features. The vocabulary must not be empty.
        vocabulary = sorted(
            row[0] for row in training.select(explode("buckets")).distinct().collect()
        ) or ["0"]
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "buckets", "word_counts"
        )
        assembler = VectorAssembler(
            inputCols=[*OVERLAP_FEATURES, "word_counts"], outputCol="features"
        )
        estimator = LogisticRegression(
            regParam=_REG_PARAM / (negatives + positives),
            standardization=False,
            tol=1e-3,
        )
        model = estimator.fit(assembler.transform(vectorizer.transform(training)))
        weights = model.coefficients.toArray().tolist()
        return cls(
            model.intercept,
            dict(zip(OVERLAP_FEATURES, weights)),
            dict(zip(map(int, vocabulary), weights[len(OVERLAP_FEATURES) :])),
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> MatchModel:
        return cls(*table.select(*cls._fields).first())

    def as_table(self, spark: SparkSession) -> DataFrame:
        return from_records(spark, [self], MATCH_MODEL.ddl)

    def probability(self) -> Column:
        """Return the probability that a row from ``extract_match_features`` matches the requested song."""
        dense_weights = [
            self.word_buckets.get(bucket, 0) for bucket in range(_WORD_BUCKETS)
        ]
        bucket_weights = from_json(lit(json.dumps(dense_weights)), "array<double>")
        base_logit = sum(
            (col(name) * weight for name, weight in self.measures.items()),
            lit(self.intercept),
        )
        return 1 / (
            1
            + exp(
                -aggregate(
                    _word_buckets(),
                    base_logit,
                    lambda acc, bucket: acc + bucket_weights[bucket],
                )
            )
        )


def evaluate_predictions(predictions: DataFrame) -> dict[str, float | None]:
    """Compute the row count, MSE and ROC AUC of ``probability`` against ``label``. The AUC is exact (rank-based)."""
    label = col("label")
    probability = col("probability")
    negatives = col("wrong")
    positives = col("right")
    label_counts = predictions.groupBy(probability).agg(
        count_if(label == 0).alias("wrong"), count_if(label == 1).alias("right")
    )
    concordant_pairs = F.sum(positives * (col("running_total") - negatives / 2))
    squared_error = F.sum(
        negatives * probability**2 + positives * (1 - probability) ** 2
    )
    metrics = with_running_total(label_counts, [], ["probability"], negatives).agg(
        coalesce(F.sum(negatives + positives), lit(0)).alias("test_rows"),
        (squared_error / F.sum(negatives + positives)).alias("test_mean_squared_error"),
        try_divide(
            concordant_pairs, F.sum(negatives).cast("double") * F.sum(positives)
        ).alias("test_area_under_roc"),
    )
    return metrics.first().asDict()


def _word_buckets() -> Column:
    return transform("extra_words", lambda word: pmod(F.hash(word), lit(_WORD_BUCKETS)))

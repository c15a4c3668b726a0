"""Test sketches, fuzzy matching, connected components and the match model against exact results on the sample tables."""

import random
from datetime import date

import numpy as np
import pytest

from tests.builders import hits, make_records, write_table
from tests.comparison import assert_rows_equal, connect_duckdb, edit_distance, rows_of
from trackyard.jobs.catalogue import learn_matches, predict_matches
from trackyard.operators import chart_files, match_quality, searches, weekly_charts
from trackyard.operators.match_model import MatchModel, build_match_examples
from trackyard.plans.chart_files import fuzzy_file_match
from trackyard.plans.downloads import approx_fetch_quantiles
from trackyard.plans.match_quality import title_match_scores
from trackyard.sources.schemas import (
    DOWNLOAD_REPORT,
    VIDEO_SEARCHES,
    WEEKLY_CHART,
    YEARLY_CHART,
)
from trackyard.sources.tables import load, table_path


def area_under_roc(scores: np.ndarray, labels: np.ndarray) -> float:
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_approx_distinct_counts_are_within_five_percent(frame):
    rng = random.Random(1)
    rows = [
        (date(2020 + n % 2, 1, 1), str(rng.randrange(40_000)), str(n % 700))
        for n in range(60_000)
    ]
    rows += [
        (date(2019, 1, 1), song, artist)
        for song, artist in [("ab", ""), ("a", "b"), ("", "ab"), ("", "")] * 3
    ]
    invalid_rows = [
        (None, "a", "b"),
        (date(2018, 1, 1), None, "b"),
        (date(2018, 1, 1), "a", None),
    ]
    estimates = weekly_charts.estimate_distinct_counts(
        frame(
            WEEKLY_CHART, make_records("chart_date song artist", *rows, *invalid_rows)
        )
    ).collect()
    duplicated_df = frame(
        WEEKLY_CHART, make_records("chart_date song artist", *rows[::-1], *rows[::7])
    ).coalesce(1)
    assert_rows_equal(weekly_charts.estimate_distinct_counts(duplicated_df), estimates)
    assert {row.period for row in estimates} == {"2019", "2020", "2021", "all"}
    for row in estimates:
        songs = {
            (song, artist)
            for day, song, artist in rows
            if row.period in ("all", str(day.year))
        }
        assert row.songs == pytest.approx(len(songs), rel=0.05)
        assert row.artists == pytest.approx(
            len({artist for _, artist in songs}), rel=0.05
        )


@pytest.mark.parametrize("tables", ["edge_tables", "medium_tables"])
def test_approx_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    daily_fetches = connect_duckdb(data_dir).sql(
        """SELECT fetched_at::DATE, list(size_bytes), list(duration_s) FROM (SELECT DISTINCT * FROM fetch_log)
           WHERE error_text IS NULL AND size_bytes IS NOT NULL AND isfinite(duration_s) GROUP BY 1"""
    )
    values_by_day = {day: columns for day, *columns in daily_fetches.fetchall()}
    quantiles = approx_fetch_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in quantiles) == sorted(
        (day, pct) for day in values_by_day for pct in (5, 50, 95, 99)
    )
    for row in quantiles:
        for estimate, values in zip(
            (row.size_bytes, row.duration_s),
            map(np.array, values_by_day[row.fetch_day]),
        ):
            assert row.attempts == len(values) and estimate in values
            assert (values < estimate).mean() <= (row.pct + 1) / 100
            assert (values <= estimate).mean() >= (row.pct - 1) / 100


def test_fuzzy_matches_exclude_exactly_matched_files_and_songs(spark, frame):
    chart_df = frame(
        YEARLY_CHART,
        make_records(
            "song artist", ("Sol", "Zé"), ("Sal", "Zé"), ("Sal", "Zé"), (None, "Zé")
        ),
    )
    file_names = [
        "Sol-Zé.mp3",
        "sal-Ze.mp3",
        "sal-Ze.webm",
        "Sal-Zé.x.mp3",
        "SAL-ZÉ.mp3",
        "nan-Zé",
    ]
    files_df = spark.createDataFrame(
        list(enumerate(file_names)), "file_id bigint, file_name string"
    )
    expected = [("Sal-Zé", file_id, file_names[file_id], 2) for file_id in (1, 2, 3, 5)]
    assert_rows_equal(chart_files.find_fuzzy_matches(chart_df, files_df), expected)


def test_fuzzy_matches_equal_brute_force_cross_join(spark, medium_tables):
    cross_join_sql = r"""
        WITH keys AS (SELECT DISTINCT replace(song || '-' || artist, ' ', '') AS song_key FROM yearly_chart), files AS (
            SELECT *, regexp_replace(file_name, '(?s)^(.+)\.[^.]*$', '\1') AS stem FROM stored_files
            WHERE folder = 'downloaded_audios' AND NOT is_dir
        )
        SELECT song_key, file_id, file_name, stem
        FROM (FROM keys ANTI JOIN files ON song_key = stem), (FROM files ANTI JOIN keys ON song_key = stem)
        WHERE abs(length(song_key) - length(stem)) <= 2
    """
    pairs = connect_duckdb(medium_tables).sql(cross_join_sql).fetchall()
    expected = [
        (*pair[:3], distance)
        for pair in pairs
        if (distance := edit_distance(pair[0], pair[3])) <= 2
    ]
    assert expected
    assert_rows_equal(fuzzy_file_match(spark, medium_tables), expected)


def test_searches_are_grouped_transitively_by_shared_videos(frame):
    rows = make_records(
        "search_text hits",
        ("d audio", hits(("one", None))),
        ("d", hits(None, ("two", None))),
        ("c", hits(("two", None), ("three", None))),
        ("e", hits(("three", None), ("", None))),
        ("b audio audio", hits(("one", None), (None, None))),
        ("a", hits(("", None), (None, None))),
        ("f", None),
    )
    connected_rows = [(song, "b audio", 4) for song in ("b audio", "c", "d", "e")]
    assert_rows_equal(
        searches.find_connected_song_groups(frame(VIDEO_SEARCHES, rows * 2)),
        [*connected_rows, ("a", "a", 1), ("f", "f", 1)],
    )


def test_constant_scores_fall_in_middle_bin_and_have_no_density(spark):
    scored_df = spark.createDataFrame([(70,)] * 3, "similaridade int")
    assert_rows_equal(
        match_quality.compute_score_histogram(scored_df).where("songs > 0"),
        [(11, 70.0, 70.05, 3)],
    )
    assert match_quality.density(scored_df).collect() == []


def test_match_model_generalises_to_unseen_songs(spark, medium_tables, output):
    result = learn_matches(
        spark, report=table_path(medium_tables, DOWNLOAD_REPORT), output=output
    )
    report_df = load(spark, medium_tables, DOWNLOAD_REPORT)
    predictions = (
        result.rows.join(report_df, "row_id")
        .join(title_match_scores(spark, medium_tables), "row_id")
        .toPandas()
    )
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    labels = test.checked_ok.to_numpy(bool)
    probabilities = test.probability.to_numpy()

    assert not set(train.texto_buscado) & set(test.texto_buscado)
    assert (
        area_under_roc(probabilities, labels)
        >= area_under_roc(test.similaridade.to_numpy(), labels) - 0.05
    )
    assert ((probabilities - labels) ** 2).mean() < (
        (train.checked_ok.mean() - labels) ** 2
    ).mean()
    assert result.totals["test_area_under_roc"] == pytest.approx(
        area_under_roc(probabilities, labels), abs=1e-12
    )
    assert (
        predictions.groupby(["texto_buscado", "titulo_video_encontrado"])
        .probability.nunique()
        .max()
        == 1
    )

    inputs = {
        "model": f"{output}/match_model",
        "report": table_path(medium_tables, DOWNLOAD_REPORT),
    }
    assert_rows_equal(
        predict_matches(spark, output=output, **inputs).rows,
        rows_of(result.rows, "row_id", "probability"),
    )


def test_match_model_trained_on_single_class_predicts_smoothed_prior(
    spark, tmp_path, output
):
    rows = make_records(
        "row_id texto_buscado titulo_video_encontrado checked_ok",
        (1, "a", "", True),
        (2, "", "?", None),
        (5, "b", None, None),
        (6, "b", "b", False),
    )
    result = learn_matches(
        spark,
        report=write_table(tmp_path / "report.parquet", DOWNLOAD_REPORT, rows),
        output=output,
    )
    assert_rows_equal(
        result.rows, [(1, "train", 2 / 3), (2, "unlabelled", 2 / 3), (6, "test", 2 / 3)]
    )


def test_match_model_learns_tokens_ignored_by_similarity_score(frame):
    def make_row(index):
        token = ("trio", "karaoke")[index % 2]
        return f"song {index}", f"Song {index} {token}", token == "trio"

    rows = make_records(
        "texto_buscado titulo_video_encontrado checked_ok", *map(make_row, range(60))
    )
    examples_df = build_match_examples(frame(DOWNLOAD_REPORT, rows))
    predictions_df = examples_df.where("split = 'test'").select(
        "label", MatchModel.fit(examples_df).probability()
    )
    assert [round(probability) for _, probability in rows_of(predictions_df)] == [
        0
    ] * 6 + [1] * 6


def test_match_model_learns_predictive_token_among_many_noise_tokens(frame):
    def make_row(index):
        token = ("trio", "karaoke")[index % 2]
        return f"song {index}", f"Song {index} {token} {noise_text}", token == "trio"

    noise_text = " ".join(f"w{index}" for index in range(600))
    rows = make_records(
        "texto_buscado titulo_video_encontrado checked_ok", *map(make_row, range(60))
    )
    examples_df = build_match_examples(frame(DOWNLOAD_REPORT, rows))
    predictions_df = examples_df.where("split = 'test'").select(
        "label", MatchModel.fit(examples_df).probability()
    )
    assert all(
        abs(label - probability) < 0.25
        for label, probability in rows_of(predictions_df)
    )

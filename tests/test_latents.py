"""Test similarity search and models on latent vectors against brute-force results and held-out data."""

import itertools
from pathlib import Path

import numpy as np
import pytest

from tests.builders import read_csv_rows, make_records, write_tables
from tests.comparison import assert_rows_equal, rows_of
from trackyard.algorithms import neighbours
from trackyard.algorithms.kmeans import fit_kmeans
from trackyard.algorithms.neighbours import find_nearest_neighbours
from trackyard.jobs import latents as jobs
from trackyard.operators import latent_models, sound_similarity
from trackyard.sources.schemas import CLIP_LATENTS, YEARLY_CHART

INVALID_LATENTS = [
    None,
    [],
    [1.0] * 63,
    [None] + [1.0] * 63,
    [float("nan")] * 64,
    [float("inf")] * 64,
]


def make_blobs(
    count: int, num_centres: int, seed: int, spread: float = 0.5
) -> np.ndarray:
    """Generate Gaussian blobs with vector ``n`` near centre ``n % num_centres``. Values are exact in float32."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(num_centres, 64))[np.arange(count) % num_centres]
    return (
        (centres + rng.normal(0, spread, (count, 64))).astype(np.float32).astype(float)
    )


def make_clip_rows(vectors, tracks=None, clip_nos=None) -> list[dict]:
    """Build one clip row per vector, using its index as the clip ID, then append rows with invalid latents."""
    tracks = [f"t{n}" for n in range(len(vectors))] if tracks is None else tracks
    valid_rows = zip(
        itertools.count(),
        tracks,
        clip_nos or itertools.repeat(0),
        np.asarray(vectors).tolist(),
    )
    invalid_rows = [
        (-1 - n, "t0", 1, latent) for n, latent in enumerate(INVALID_LATENTS)
    ]
    return make_records("clip_id track_name clip_no latent", *valid_rows, *invalid_rows)


def cosine_similarity_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def validate_and_compute_recall(
    results: list, vectors: np.ndarray, owners: list, k: int = 5
) -> float:
    """Assert that neighbour lists are complete, correctly scored and sorted, then return recall@k."""
    exact_scores = cosine_similarity_matrix(vectors)
    owners = np.array(owners)
    exact_scores[owners[:, None] == owners] = -np.inf
    rows_by_clip = itertools.groupby(sorted(results), key=lambda row: row[0])
    in_top_k = []
    for expected_clip, (clip, rows) in zip(
        range(len(vectors)), rows_by_clip, strict=True
    ):
        _, ranks, neighbour_ids, similarities = zip(*rows)
        size = min(k, np.isfinite(exact_scores[clip]).sum())
        assert (
            clip == expected_clip
            and ranks == tuple(range(1, size + 1))
            and len(set(neighbour_ids)) == size
        )
        assert similarities == pytest.approx(
            exact_scores[clip, list(neighbour_ids)], abs=1e-9
        )
        sort_keys = [
            (-similarity, neighbour)
            for similarity, neighbour in zip(similarities, neighbour_ids)
        ]
        assert sort_keys == sorted(sort_keys)
        in_top_k += [
            similarity >= np.sort(exact_scores[clip])[-size] - 1e-4
            for similarity in similarities
        ]
    return np.mean(in_top_k)


def test_returns_all_candidates_when_fewer_than_k(frame):
    vectors = make_blobs(12, 3, seed=1)
    tracks = ["long"] * 9 + ["a", "b", "b"]
    vectors[1] = vectors[0]
    rows = make_clip_rows([*vectors, np.zeros(64)], [*tracks, "silent"])
    assert (
        validate_and_compute_recall(
            sound_similarity.find_similar_clips(frame(CLIP_LATENTS, rows)).collect(),
            vectors,
            tracks,
        )
        == 1
    )


def test_similar_clip_search_continues_until_target_recall(frame, monkeypatch):
    recall_estimates = [0.89, 0.9]
    vectors = make_blobs(12, 3, seed=1)
    monkeypatch.setattr(
        neighbours, "_recall", lambda top_k, thresholds: recall_estimates.pop(0)
    )
    results = sound_similarity.find_similar_clips(
        frame(CLIP_LATENTS, make_clip_rows(vectors))
    ).collect()
    assert (
        not recall_estimates
        and validate_and_compute_recall(results, vectors, list(range(12))) >= 0.9
    )


@pytest.mark.parametrize(
    "case", ["even", "shapeless", "hot vector", "hot track", "nearly one track"]
)
def test_nearest_neighbour_recall_with_multilevel_index(spark, case):
    vectors, owners = make_blobs(1500, 30, seed=2), [f"t{n // 4}" for n in range(1500)]
    if case == "shapeless":
        vectors = make_blobs(1500, 1500, seed=2)
    if case == "hot vector":
        vectors[::3] = vectors[0]
    if case == "hot track":
        owners = ["radio" if n % 30 < 10 else owner for n, owner in enumerate(owners)]
    if case == "nearly one track":
        owners = ["a", "a", "b", *["radio"] * 1497]
    rows = list(zip(itertools.count(), itertools.repeat(0), owners, vectors.tolist()))
    points_df = spark.createDataFrame(
        rows, "id bigint, scope int, owner string, vector array<float>"
    )
    neighbours_df = find_nearest_neighbours(
        points_df,
        points_df,
        5,
        recall=0.95,
        cell_size=400 if case == "shapeless" else 40,
    )
    assert validate_and_compute_recall(neighbours_df.collect(), vectors, owners) >= 0.9


def test_beam_widening_on_unclustered_vectors_does_not_rescore_pairs(
    spark, monkeypatch
):
    def search_spy(
        queries,
        items,
        loads,
        count,
        few_queries=False,
        original_search=neighbours._search,
    ):
        if not few_queries:
            members_df = (
                items.join(loads.select("cell"), "cell")
                .select("cell", "id")
                .toDF("cell", "item")
            )
            pairs_per_pass.append(
                rows_of(queries.join(members_df, "cell"), "id", "item")
            )
        return original_search(queries, items, loads, count, few_queries)

    pairs_per_pass = []
    vectors = make_blobs(300, 300, seed=11)
    monkeypatch.setattr(neighbours, "_search", search_spy)
    rows = [(i, 0, i, vector) for i, vector in enumerate(vectors.tolist())]
    points_df = spark.createDataFrame(
        rows, "id bigint, scope int, owner int, vector array<float>"
    )
    results = find_nearest_neighbours(
        points_df, points_df, 5, recall=0.8, beam=1
    ).collect()
    scored_pairs = list(itertools.chain.from_iterable(pairs_per_pass))
    assert (
        len(pairs_per_pass) > 2
        and len(set(scored_pairs)) == len(scored_pairs) < 300 * 300
    )
    assert validate_and_compute_recall(results, vectors, list(range(300))) >= 0.8


def test_only_one_batch_of_replicated_queries_is_on_disk_at_a_time(spark, monkeypatch):
    def search_spy(
        queries,
        items,
        loads,
        count,
        few_queries=False,
        original_search=neighbours._search,
    ):
        if not few_queries:
            assert not any(file.exists() for file in files)
            assert spark.conf.get(cleanup_key) == "true"
            files.extend(
                Path(file.removeprefix("file:")) for file in queries.inputFiles()
            )
            batch_sizes.append(queries.count())
        return original_search(queries, items, loads, count, few_queries)

    files = []
    batch_sizes = []
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    rows = [
        (i, 0, i, vector)
        for i, vector in enumerate(make_blobs(300, 6, seed=12).tolist())
    ]
    points_df = spark.createDataFrame(
        rows, "id bigint, scope int, owner int, vector array<float>"
    )
    unbatched_rows = rows_of(
        find_nearest_neighbours(points_df, points_df, 5, recall=0.9, beam=3)
    )
    monkeypatch.setattr(neighbours, "_search", search_spy)
    monkeypatch.setattr(neighbours, "_LEAST_WAVE_ROWS", 1)
    assert_rows_equal(
        find_nearest_neighbours(points_df, points_df, 5, recall=0.9, beam=3),
        unbatched_rows,
    )
    assert sum(batch_sizes) >= 3 * 300 and max(batch_sizes) < 1.5 * 300
    assert spark.conf.get(cleanup_key) == "false"


def test_predecessors_match_brute_force(frame):
    vectors = make_blobs(120, 5, seed=3)
    rng = np.random.default_rng(3)
    vectors[1] = -vectors[0]
    years = rng.integers(1960, 2000, 60).tolist()
    countries = [
        ["Brazil"],
        ["United States"],
        ["United States", "Brazil"],
        ["United States", None],
        ["Peru"],
    ]
    chart = [
        {
            "song": f"s {song}",
            "artist": "a",
            "chart_year": years[song] + year_offset,
            "country": country,
        }
        for song in range(60)
        for year_offset, country in enumerate(countries[song % 5])
    ]
    means = vectors.reshape(60, 2, 64).mean(axis=1)
    means[0] = 1
    expected = []
    for song in (song for song in range(1, 60) if song % 5 in (0, 2)):
        candidates = [
            other
            for other in range(60)
            if other % 5 in (1, 3) and 0 <= years[song] - years[other] <= 10
        ]
        if candidates:
            similarity, best_match = max(
                (cosine_similarity_matrix(means)[song, other], other)
                for other in candidates
            )
            expected.append(
                (f"s{song}-a", years[song], f"s{best_match}-a", float(similarity))
            )
    latents_df = frame(
        CLIP_LATENTS,
        make_clip_rows(vectors, [f"s{clip // 2}-a" for clip in range(120)]),
    )
    assert_rows_equal(
        sound_similarity.find_similar_predecessors(
            frame(YEARLY_CHART, chart), latents_df
        ),
        expected,
    )


def test_clustering_converges_with_low_inertia_and_saves_centres(
    spark, tmp_path, output
):
    vectors = np.vstack([make_blobs(6000, 12, seed=4), np.zeros((3, 64))])
    data_dir = write_tables(tmp_path, clip_latents=make_clip_rows(vectors))
    result = jobs.cluster_clips(
        spark, latents=f"{data_dir}/clip_latents.parquet", output=output
    )
    _, clusters, distances = map(np.array, zip(*sorted(result.rows.collect())))
    means = np.array(
        [vectors[clusters == cluster].mean(axis=0) for cluster in range(12)]
    )
    squared_distances = ((vectors[:, None] - means) ** 2).sum(axis=2)
    assert distances == pytest.approx(
        squared_distances[np.arange(len(vectors)), clusters]
    )
    assert (squared_distances.argmin(axis=1) == clusters).mean() >= 0.98
    assert distances.sum() <= 1.1 * sum(
        vectors[:6000][blob::12].var(axis=0).sum() * 500 for blob in range(12)
    )
    saved_rows = sorted(spark.read.parquet(result.outputs["cluster_centres"]).collect())
    np.testing.assert_allclose([row.centre for row in saved_rows], means, atol=1e-9)


@pytest.mark.parametrize("distinct", [1, 5, 12, 20])
def test_kmeans_uses_all_clusters_on_skewed_data(spark, distinct):
    vectors = make_blobs(distinct, distinct, seed=5).tolist()
    points_df = spark.createDataFrame(
        [(vector,) for vector in vectors + vectors[:1] * 500], "vector array<float>"
    )
    model = fit_kmeans(points_df, 500 + distinct, 12)
    assert len(model.sizes) == min(distinct, 12) and model.sizes.sum() == 500 + distinct


def test_kmeans_assigns_rare_outliers_to_separate_cluster(spark):
    points_df = spark.range(100_000).selectExpr(
        "array(float(if(id < 2, 1e4, id % 2)), float(id % 7 / 70)) AS vector"
    )
    assert sorted(fit_kmeans(points_df, 100_000, 3).sizes) == [2, 49_999, 49_999]


def test_kmeans_separates_near_duplicate_vectors(spark):
    points_df = spark.createDataFrame(
        [([0.0, 1.0],), ([1e-40, 1.0],), ([1e38, 1.0],)], "vector array<float>"
    )
    assert fit_kmeans(points_df, 3, 12).sizes.tolist() == [1, 1, 1]


def test_principal_axes_match_covariance_spectrum(frame):
    vectors = np.vstack([make_blobs(200, 10, seed=6), np.zeros((2, 64))])
    axes_df = latent_models.principal_axes(frame(CLIP_LATENTS, make_clip_rows(vectors)))
    axis_numbers, variances, variance_ratios, components = map(
        np.array, zip(*sorted(axes_df.collect()))
    )
    spectrum = np.linalg.svd(vectors - vectors.mean(axis=0), compute_uv=False) ** 2 / (
        len(vectors) - 1
    )
    assert axis_numbers.tolist() == list(range(1, 9))
    assert variances == pytest.approx(
        spectrum[:8]
    ) and variance_ratios == pytest.approx(spectrum[:8] / spectrum.sum())
    assert (vectors @ components.T).var(axis=0, ddof=1) == pytest.approx(variances)
    np.testing.assert_allclose(components @ components.T, np.eye(8), atol=1e-9)


def test_identical_vectors_have_no_principal_axes(frame):
    identical_vectors = make_blobs(1, 1, seed=7).repeat(37, axis=0)
    assert latent_models.principal_axes(
        frame(CLIP_LATENTS, make_clip_rows(identical_vectors))
    ).isEmpty()


def test_next_clip_model_matches_ridge_regression(frame):
    vectors = make_blobs(153, 7, seed=8)
    tracks = [f"t{n // 5}" for n in range(150)]
    clip_nos = [n % 5 for n in range(150)]
    rows = make_clip_rows(
        vectors, [*tracks, "t0", "t1", "t2"], [*clip_nos, 2, 6, 2**31 - 1]
    )
    features, targets = (
        np.array([vectors[n + step] for n in range(150) if n % 5 < 4])
        for step in (0, 1)
    )
    design_matrix = np.block(
        [[np.ones((120, 1)), features], [np.zeros((64, 1)), np.eye(64)]]
    )
    solution = np.linalg.lstsq(design_matrix, np.vstack([targets, np.zeros((64, 64))]))[
        0
    ]
    predictions = design_matrix[:120] @ solution, features
    rmse, baseline_rmse = (
        np.sqrt(((targets - prediction) ** 2).mean(axis=0)).tolist()
        for prediction in predictions
    )
    expected = zip(
        range(1, 65),
        [120] * 64,
        solution[0].tolist(),
        solution[1:].T.tolist(),
        rmse,
        baseline_rmse,
    )
    assert_rows_equal(
        latent_models.fit_next_clip_model(frame(CLIP_LATENTS, rows)), list(expected)
    )


def test_genre_model_is_fitted_on_training_split_only(spark, tmp_path, output):
    genres = ["pop", "samba", "jazz"]
    chart = [
        {"song": f"s{n}", "artist": "a", "genre": genres[n % 3]} for n in range(1, 90)
    ]
    chart += make_records(
        "song artist genre",
        ("s0", "a", "rap"),
        ("s0", "a", "folk"),
        ("s90", "a", "Pop"),
    )
    latents = make_clip_rows(
        make_blobs(100, 3, seed=9, spread=1), [f"s{n}-a" for n in range(100)]
    )
    data_dir = write_tables(tmp_path, yearly_chart=chart, clip_latents=latents)
    inputs = {
        "chart": f"{data_dir}/yearly_chart.parquet",
        "latents": f"{data_dir}/clip_latents.parquet",
    }
    result = jobs.learn_genres(spark, output=output, **inputs)

    labels = ["folk", *(genres[n % 3] for n in range(1, 90)), *[None] * 10]
    splits = [
        "unlabelled" if n >= 90 else "train" if n % 5 else "test" for n in range(100)
    ]
    assert_rows_equal(
        result.rows,
        [(f"s{n}-a", labels[n], splits[n], genres[n % 3]) for n in range(100)],
    )
    assert result.totals == {"test_tracks": 18, "test_accuracy": pytest.approx(17 / 18)}

    model_path = f"{output}/genre_model"
    predictions_df = jobs.predict_genres(
        spark, model=model_path, latents=inputs["latents"], output=output
    ).rows
    assert rows_of(predictions_df) == rows_of(
        result.rows, "track_name", "predicted_genre"
    )


def test_prediction_is_null_without_training_tracks(spark, edge_tables, output):
    inputs = {
        "chart": f"{edge_tables}/yearly_chart.parquet",
        "latents": f"{edge_tables}/clip_latents.parquet",
    }
    assert_rows_equal(
        jobs.learn_genres(spark, output=output, **inputs).rows,
        [("A/B", None, "unlabelled", None)],
    )


def test_latents_round_trip_through_npy_files(spark, tmp_path, output):
    vectors = make_blobs(3, 3, seed=10)
    data_dir = write_tables(
        tmp_path,
        clip_latents=make_clip_rows(vectors, ["Dr. É", "Dr. É", ".b"], [7, 7, 1234]),
    )
    export_result = jobs.export_latents(
        spark, latents=f"{data_dir}/clip_latents.parquet", output=output, as_files=True
    )
    folder = Path(export_result.outputs["npy_files"])
    array = np.load(folder / "Dr. É_parte_007.npy")
    assert array.dtype == "<f4" and array.tolist() == vectors[0].tolist()
    problems = [
        row["problem"]
        for row in read_csv_rows(export_result.outputs["unexported_clips"])
    ]
    assert sorted(problems) == [
        "name_taken",
        *["unusable_latent"] * len(INVALID_LATENTS),
    ]

    np.save(folder / "moments_parte_000.npy", np.arange(128.0).reshape(1, 64, 2))
    (folder / "broken_parte_000.npy").write_bytes(
        (folder / "Dr. É_parte_007.npy").read_bytes()[:-1]
    )
    assert_rows_equal(
        jobs.import_latents(spark, folder=str(folder), output=output).rows.drop(
            "clip_id"
        ),
        [
            ("Dr. É", 7, vectors[0].tolist()),
            (".b", 1234, vectors[2].tolist()),
            ("moments", 0, [2 * dim + 0.5 for dim in range(64)]),
            ("broken", 0, None),
        ],
    )

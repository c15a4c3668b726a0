"""Jobs that encode clips as latent vectors, and train and apply models on those vectors."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, regexp_extract, when

from trackyard.conventions import CLIP_EXTENSION, CLIP_MARKER, Folder
from trackyard.functions.encoding import Encoder, spectral_summary
from trackyard.functions.vectors import from_npy, to_npy
from trackyard.jobs.inputs import (
    DEFAULT_HEADERS,
    read_audio,
    read_listing,
    read_report,
    with_audio,
)
from trackyard.jobs.outputs import JobOutput, JobResult
from trackyard.operators import audio, clips, match_quality, sound_similarity
from trackyard.operators.latent_models import GenreModel, labelled_tracks
from trackyard.sources import schemas
from trackyard.sources.folders import list_folders, with_contents
from trackyard.sources.scratch import materialize
from trackyard.sources.tables import read_table


def select_clips(
    spark: SparkSession,
    *,
    report: str,
    output: str,
    listing: str | None = None,
    store: str | None = None,
    extension: str = CLIP_EXTENSION,
    headers: Mapping[str, str] = DEFAULT_HEADERS,
) -> JobResult:
    """Save the old and new names of the clips of well-matched songs. No file is moved or renamed.

    Files come from a storage ``listing`` or a scan of the ``store`` folder. For files written by
    ``split_into_clips``, set ``extension`` to ``.wav``.
    """
    files = read_listing(
        spark,
        listing,
        store,
        (f"{folder}/{Folder.CLIPS}" for folder in Folder.CATALOGUE),
    )
    good_matches = match_quality.good_matches(read_report(spark, report, headers))
    selected = clips.select_clips(files, good_matches, extension=extension)
    out = JobOutput(spark, output)
    return out.result(out.save_table("selected_clips", selected, selected=count("*")))


def encode_clips(
    spark: SparkSession,
    *,
    output: str,
    listing: str | None = None,
    folder: str | None = None,
    selection: str | None = None,
    encoder: Encoder = spectral_summary,
    decode: bool = False,
    as_files: bool = False,
) -> JobResult:
    """Encode every 10-second audio clip, save the vectors as arrays and in ``clip_latents``, and list the failures.

    To encode only selected files, pass the ``selection`` that ``select_clips`` saved for the same listing or store.
    """
    if selection and folder:
        selected = read_table(
            spark, selection, schemas.CLIP_SELECTION
        ).withColumnRenamed("old_name", "file_name")
        files = with_audio(selected, folder, decode)
    else:
        files = read_audio(spark, listing, folder, decode)
        if selection:
            files = files.join(
                read_table(spark, selection, schemas.CLIP_SELECTION),
                "file_id",
                "left_semi",
            )
    out = JobOutput(spark, output)
    encoded = out.save_table(
        "encoded_clips", with_npy_bytes(audio.encoded_clips(files, encoder))
    )
    save_latents(out, encoded, as_files)
    return out.result(encoded)


def with_npy_bytes(encoded: DataFrame) -> DataFrame:
    return encoded.withColumn("npy", to_npy(col("latent")))


def save_latents(out: JobOutput, encoded: DataFrame, as_files: bool) -> None:
    """Save successfully encoded clips to ``clip_latents`` for downstream jobs, and list the failures as CSV."""
    succeeded = encoded.filter("problem IS NULL")
    failed = encoded.filter("problem IS NOT NULL")
    out.save_table(
        "clip_latents",
        succeeded.select(*schemas.CLIP_LATENTS.columns),
        encoded=count("*"),
    )
    out.save_csv(
        "unencoded_clips",
        failed.select("file_id", "file_name", "clip_no", "problem"),
        failed=count("*"),
    )
    if as_files:
        out.save_files("npy_files", succeeded, "npy_name", "npy", owner="file_id")


def export_latents(
    spark: SparkSession, *, latents: str, output: str, as_files: bool = False
) -> JobResult:
    """Save one named ``.npy`` array per clip, list the skipped clips, and read the arrays back."""
    plan = clips.build_export_plan(read_table(spark, latents, schemas.CLIP_LATENTS))
    arrays = plan.filter("problem IS NULL").select(
        "npy_name", "clip_id", to_npy(col("latent")).alias("npy")
    )
    out = JobOutput(spark, output)
    exported = out.save_table("latent_arrays", arrays, exported=count("*"))
    out.save_csv(
        "unexported_clips",
        plan.filter("problem IS NOT NULL").drop("latent"),
        left_out=count("*"),
    )
    if as_files:
        out.save_files("npy_files", exported, "npy_name", "npy", owner="clip_id")
    return out.result(
        exported.select("npy_name", "clip_id", from_npy(col("npy")).alias("latent"))
    )


def import_latents(spark: SparkSession, *, folder: str, output: str) -> JobResult:
    """Load a folder of per-clip ``.npy`` files into ``clip_latents``; malformed files get a null latent."""
    clip_pattern = rf"(?s)\A(.*){CLIP_MARKER}([0-9]{{1,9}})\.npy\z"
    npy_files = list_folders(spark, folder).filter(
        ~col("is_dir") & col("file_name").rlike(clip_pattern)
    )
    clip_latents = with_contents(npy_files, folder, "npy").select(
        col("file_id").alias("clip_id"),
        regexp_extract("file_name", clip_pattern, 1).alias("track_name"),
        regexp_extract("file_name", clip_pattern, 2).cast("int").alias("clip_no"),
        from_npy(col("npy")).alias("latent"),
    )
    out = JobOutput(spark, output)
    return out.result(
        out.save_table(
            "clip_latents", clip_latents, files=count("*"), readable=count("latent")
        )
    )


def cluster_clips(
    spark: SparkSession, *, latents: str, output: str, clusters: int = 12
) -> JobResult:
    """Cluster the clips by latent vector, and save the centroids and cluster assignments."""
    assignments, centroids = sound_similarity.cluster_clips(
        read_table(spark, latents, schemas.CLIP_LATENTS), clusters
    )
    out = JobOutput(spark, output)
    out.save_table("cluster_centres", centroids)
    return out.result(
        out.save_table(
            "clip_clusters", assignments, squared_distance=F.sum("squared_distance")
        )
    )


def learn_genres(
    spark: SparkSession, *, chart: str, latents: str, output: str
) -> JobResult:
    """Train a genre classifier on the latents of labelled chart songs; save the model and a prediction per track."""
    tracks = materialize(
        labelled_tracks(
            read_table(spark, chart, schemas.YEARLY_CHART),
            read_table(spark, latents, schemas.CLIP_LATENTS),
        )
    )
    model = GenreModel.fit(tracks)
    predictions = tracks.withColumn(
        "predicted_genre", model.predict(col("vector"))
    ).drop("vector")
    is_correct = when(
        col("split") == "test",
        col("predicted_genre").eqNullSafe(col("known_genre")).cast("int"),
    )
    out = JobOutput(spark, output)
    out.save_table("genre_model", model.as_table(spark))
    return out.result(
        out.save_table(
            "predicted_genres",
            predictions,
            test_tracks=count(is_correct),
            test_accuracy=avg(is_correct),
        )
    )


def predict_genres(
    spark: SparkSession, *, model: str, latents: str, output: str
) -> JobResult:
    """Apply a saved genre model to clip latents, and save the predicted genre for every track."""
    genre_model = GenreModel.from_table(read_table(spark, model, schemas.GENRE_MODEL))
    tracks = sound_similarity.compute_track_vectors(
        read_table(spark, latents, schemas.CLIP_LATENTS)
    )
    predictions = tracks.select(
        "track_name", genre_model.predict(col("vector")).alias("predicted_genre")
    )
    out = JobOutput(spark, output)
    return out.result(
        out.save_table("predicted_genres", predictions, tracks=count("*"))
    )

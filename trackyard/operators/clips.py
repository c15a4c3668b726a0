"""Selection, latent coverage and acquisition funnel metrics for the 10-second clips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    isnull,
    lit,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from trackyard.algorithms.joins import skew_join, with_outranked_flag
from trackyard.conventions import CLIP_EXTENSION, Folder
from trackyard.functions.names import (
    clip_name,
    is_clip_name,
    track_to_search_text,
    strip_clip_suffix,
    strip_temp_prefix,
)
from trackyard.functions.nulls import all_not_null
from trackyard.functions.vectors import is_valid_latent
from trackyard.operators.audio import track_name
from trackyard.operators.downloads import with_search_request
from trackyard.operators.match_quality import good_matches
from trackyard.operators.storage import filter_files_in_folders
from trackyard.sources.scratch import materialize

FUNNEL_STAGES = ("reported", "found", "well_matched", "clipped", "encoded")


def select_clips(
    listing: DataFrame,
    matches: DataFrame,
    folders: Sequence[str] = Folder.CATALOGUE,
    extension: str = CLIP_EXTENSION,
) -> DataFrame:
    """Select clips for the songs in ``matches``, deduplicated by name after stripping the temporary prefix."""
    new_name = strip_temp_prefix(col("file_name"))
    clips = (
        _stored_clips(listing, extension)
        .filter(regexp_replace("folder", r"/[^/]*\z", "").isin(*folders))
        .withColumns(
            {
                "new_name": new_name,
                "texto_buscado": track_to_search_text(strip_clip_suffix(new_name)),
            }
        )
    )
    selected = skew_join(
        clips, matches.select("texto_buscado").distinct(), "texto_buscado", "left_semi"
    )
    first_file = F.min(struct("file_id", "folder", col("file_name").alias("old_name")))
    deduplicated = selected.groupBy("new_name").agg(
        first_file.alias("first"), count("*").alias("copies")
    )
    return deduplicated.select("new_name", "first.*", "copies")


def select_tracks(clips: DataFrame, matches: DataFrame) -> DataFrame:
    """Select the newly split files for the songs in ``matches``, adding ``track_name`` and the song's best score.

    When files share a track name, all but the one with the lowest ID are flagged as ``outranked``.
    """
    track_name_col = track_name(col("file_name"))
    files = clips.filter("clip_no = 0").select(
        "file_id", "file_name", track_name_col.alias("track_name")
    )
    best_scores = matches.groupBy("texto_buscado").agg(
        F.max("similaridade").alias("similaridade")
    )
    keyed_files = files.withColumn(
        "texto_buscado", track_to_search_text(col("track_name"))
    )
    selected = materialize(
        skew_join(keyed_files, best_scores, "texto_buscado", "inner").drop(
            "texto_buscado"
        )
    )
    return with_outranked_flag(selected, "track_name", "file_id")


def unencoded_clips(listing: DataFrame, latents: DataFrame) -> DataFrame:
    """Return one row per stored clip without a valid latent, as input for the next encoder run."""
    unencoded = _stored_clips(listing).join(
        _encoded_ids(latents), col("file_id") == col("clip_id"), "left_anti"
    )
    return unencoded.select("file_id", "folder", "file_name")


def latent_coverage(listing: DataFrame, latents: DataFrame) -> DataFrame:
    """Count clips with a valid latent per folder and track, and list the names of those without one.

    Only unencoded clip names are collected. If a track has millions, use ``unencoded_clips`` to get them as rows.
    """
    encoded_count = count("clip_id")
    return (
        _stored_clips(listing)
        .join(_encoded_ids(latents), col("file_id") == col("clip_id"), "left")
        .groupBy("folder", strip_clip_suffix(col("file_name")).alias("track"))
        .agg(
            count("*").alias("clips"),
            encoded_count.alias("encoded"),
            (encoded_count / count("*")).alias("coverage"),
            sort_array(collect_list(when(isnull("clip_id"), col("file_name")))).alias(
                "missing_clips"
            ),
        )
    )


def acquisition_funnel(
    catalogue: DataFrame, report: DataFrame, listing: DataFrame, latents: DataFrame
) -> DataFrame:
    """Count the distinct songs per target folder that reach each funnel stage, from search to encoding.

    Each stage implies all earlier ones, so each source only needs to emit the highest stage it confirms.
    """
    matches = materialize(good_matches(report).select("texto_buscado"))
    clips = select_clips(listing, matches).join(
        _encoded_ids(latents), col("file_id") == col("clip_id"), "left"
    )
    reported, found, well_matched, clipped, encoded = range(len(FUNNEL_STAGES))
    song_stages = (
        matches.withColumn("stage", lit(well_matched))
        .union(
            report.select(
                "texto_buscado",
                when(isnull("titulo_video_encontrado"), reported).otherwise(found),
            )
        )
        .union(
            clips.select(
                track_to_search_text(strip_clip_suffix(col("new_name"))),
                when(isnull("clip_id"), clipped).otherwise(encoded),
            )
        )
    )
    max_stages = song_stages.groupBy("texto_buscado").agg(F.max("stage").alias("stage"))
    songs = (
        with_search_request(catalogue)
        .filter(all_not_null("folder"))
        .select("folder", "texto_buscado")
        .distinct()
    )
    return (
        songs.join(max_stages, "texto_buscado", "left")
        .groupBy("folder")
        .agg(
            count("*").alias("songs"),
            *(
                count_if(col("stage") >= stage).alias(name)
                for stage, name in enumerate(FUNNEL_STAGES)
            ),
        )
    )


def build_export_plan(latents: DataFrame) -> DataFrame:
    """Return each clip with its ``npy_name`` and any ``problem`` that prevents its export."""
    candidates = latents.select(
        clip_name(col("track_name"), col("clip_no"), ".npy").alias("npy_name"),
        "clip_id",
        "latent",
        when(is_valid_latent(col("latent")), col("clip_id")).alias("claim"),
    )
    skip_reason = when(isnull("claim"), "unusable_latent").when(
        col("outranked"), "name_taken"
    )
    flagged = with_outranked_flag(candidates, "npy_name", "claim")
    return flagged.select("npy_name", "clip_id", "latent", skip_reason.alias("problem"))


def _stored_clips(listing: DataFrame, extension: str = CLIP_EXTENSION) -> DataFrame:
    subfolder_files = filter_files_in_folders(listing, Folder.CLIPS).filter(
        col("folder").contains("/")
    )
    return subfolder_files.filter(is_clip_name(col("file_name"), extension))


def _encoded_ids(latents: DataFrame) -> DataFrame:
    return latents.filter(is_valid_latent(col("latent"))).select("clip_id")

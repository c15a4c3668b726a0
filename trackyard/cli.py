"""Command-line interface with one subcommand per job, whose options are the job's keyword-only arguments."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
import shlex
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from trackyard.errors import InputError
from trackyard.jobs import audio, catalogue, charts, latents, rhythm, workflows
from trackyard.jobs.outputs import JobOutput, JobResult, log
from trackyard.plans import named_queries
from trackyard.session import build_session
from trackyard.sources.scratch import scratch_scope
from trackyard.streaming import charts as chart_streams
from trackyard.streaming import downloads as download_streams
from trackyard.streaming import segments


def run_query(
    spark: SparkSession, *, name: str, data_dir: str, output: str | None = None
) -> JobResult:
    """Run a named query on a folder of tables, and save its result under ``output`` or show its first rows."""
    queries = named_queries()
    if name not in queries:
        raise InputError(
            f"There is no query '{name}'. Choose from: {', '.join(sorted(queries))}."
        )
    df = queries[name](spark, data_dir)
    job_output = JobOutput(spark, output)
    if output:
        df = job_output.save_table(name, df)
    else:
        df.show()
    return job_output.result(df)


JOBS: tuple[Callable[..., JobResult], ...] = (
    charts.enrich_chart,
    charts.merge_origins,
    charts.export_chart,
    charts.report_influence,
    charts.load_weekly_charts,
    charts.fetch_chart_audio,
    charts.list_chart_files,
    charts.find_missing_songs,
    charts.retry_missing_songs,
    catalogue.scrape_catalogue,
    catalogue.merge_crawled_songs,
    catalogue.download_catalogue,
    catalogue.list_playlist_videos,
    catalogue.download_playlists,
    catalogue.clean_up_downloads,
    catalogue.score_matches,
    catalogue.learn_matches,
    catalogue.predict_matches,
    catalogue.build_scored_catalogue,
    audio.cut_heads,
    audio.split_into_clips,
    audio.convert_to_mp3,
    audio.track_audio_beats,
    audio.write_beat_reports,
    audio.keep_track_heads,
    rhythm.index_frames,
    rhythm.measure_tempo,
    latents.select_clips,
    latents.encode_clips,
    latents.export_latents,
    latents.import_latents,
    latents.cluster_clips,
    latents.learn_genres,
    latents.predict_genres,
    workflows.clean_chart,
    workflows.study_weekly_charts,
    workflows.collect_chart_audio,
    workflows.analyse_playlists,
    workflows.analyse_downloads,
    workflows.prepare_latents,
    chart_streams.upsert_weekly_charts,
    chart_streams.count_origins,
    download_streams.monitor_fetches,
    download_streams.find_retry_bursts,
    download_streams.follow_searches,
    download_streams.upsert_statuses,
    segments.summarise_segments,
    run_query,
)


def main(
    argv: Sequence[str] | None = None, jobs: Sequence[Callable[..., JobResult]] = JOBS
) -> int:
    """Run one job and print its output locations and totals as JSON. Returns the exit status."""
    options = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig()
    log.setLevel(logging.INFO)
    job = options.pop("job")
    scratch_dir = options.pop("scratch")
    spark = build_session(
        options.pop("master"),
        {"spark.checkpoint.dir": scratch_dir} if scratch_dir else {},
    )
    try:
        with scratch_scope(spark):
            result = job(spark, **options)
    except InputError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    print(
        json.dumps(
            {"outputs": result.outputs, "totals": result.totals},
            indent=2,
            ensure_ascii=False,
        )
    )
    return 0


def build_parser(jobs: Sequence[Callable[..., JobResult]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trackyard", description="Run one job on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    parser.add_argument(
        "--scratch",
        help="folder for intermediate tables, unless spark.checkpoint.dir names one",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        doc = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        command.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                command.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    **_infer_option_kwargs(parameter.default),
                )
    return parser


def _infer_option_kwargs(default: object) -> dict:
    """Infer an option's ``add_argument`` keyword arguments from its default value."""
    if default is inspect.Parameter.empty:
        return {"required": True}
    if default is None:
        return {}
    if isinstance(default, bool):
        return {"action": "store_true"}
    if isinstance(default, Mapping):
        return {"default": default, "type": json.loads, "metavar": "JSON"}
    if isinstance(default, tuple):
        return {
            "default": default,
            "type": shlex.split,
            "help": f"default: {shlex.join(default)}",
        }
    if callable(default):
        return {
            "default": default,
            "type": pkgutil.resolve_name,
            "metavar": "MODULE:FUNCTION",
        }
    return {"default": default, "type": type(default), "help": f"default: {default}"}

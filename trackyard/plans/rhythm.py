"""Queries on beats and tempo, derived from an audio analyser's onset time series.

In the data directory, ``onset_frames.parquet`` may be either the raw table or a frame index.
"""

from pyspark.sql import DataFrame, SparkSession

from trackyard.conventions import Folder
from trackyard.jobs import audio as jobs
from trackyard.jobs.inputs import read_onsets
from trackyard.operators import beat_reports, beat_tracking, rhythm
from trackyard.plans.sql_parts import FRAMES
from trackyard.sources.schemas import ONSET_FRAMES, STORED_FILES
from trackyard.sources.scratch import materialize, scratch_path
from trackyard.sources.tables import load, table_path

_AUDIO_STATES = rf"""(
    SELECT *, CASE WHEN result_name IN (SELECT file_name FROM stored_files WHERE folder = '{Folder.BEAT_REPORTS}')
                   THEN 'done'
                   WHEN file_id IN (SELECT track_id FROM {FRAMES}) THEN 'pending' ELSE 'no_signal' END AS beat_state
    FROM (
        SELECT file_id, file_name, regexp_replace(file_name, '\.(mp3|wav|ogg|flac)$', '.txt') AS result_name
        FROM stored_files WHERE folder GLOB '{Folder.SELECTED}' AND NOT is_dir AND result_name <> file_name
    )
)"""


def beat_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's beats, detected as onset strength peaks and numbered in time order."""
    return rhythm.beats(rhythm.detect_beat_markers(_load_onsets(spark, data_dir)))


BEAT_TIMES_SQL = f"""
SELECT track_id, row_number() OVER (PARTITION BY track_id ORDER BY t) AS beat_no, beat_s, strength
FROM (
    SELECT *, t - min(t) OVER track AS beat_s FROM {FRAMES} WINDOW track AS (PARTITION BY track_id ORDER BY t)
    QUALIFY strength > lag(strength) OVER track AND strength >= lead(strength) OVER track
)
"""


def track_tempo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's tempo, beat count and first ten beat times."""
    return rhythm.track_tempo(
        materialize(rhythm.detect_beat_markers(_load_onsets(spark, data_dir)))
    )


TRACK_TEMPO_SQL = f"""
SELECT track_id, count(beat_no) AS beats, 60 / median(gap) AS bpm,
       coalesce(list(round_even(beat_s, 2) ORDER BY beat_no) FILTER (beat_no <= 10), []) AS first_beats,
       count(*) FILTER (beat_no > 10) AS more_beats
FROM (SELECT DISTINCT track_id FROM {FRAMES}) LEFT JOIN (
    SELECT *, beat_s - lag(beat_s) OVER (PARTITION BY track_id ORDER BY beat_no) AS gap FROM ({BEAT_TIMES_SQL})
) USING (track_id) GROUP BY track_id
"""


def clip_tempo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tempo of each 10-second clip and its ratio to the track tempo."""
    return rhythm.clip_tempo(
        materialize(rhythm.detect_beat_markers(_load_onsets(spark, data_dir)))
    )


CLIP_TEMPO_SQL = f"""
WITH placed AS (SELECT *, floor(round(beat_s, 3) / 10)::BIGINT AS clip_no FROM ({BEAT_TIMES_SQL})), clips AS (
    SELECT track_id, clip_no, printf('%03d', clip_no) AS clip_label, count(*) AS beats, 60 / median(gap) AS bpm
    FROM (SELECT *, beat_s - lag(beat_s) OVER (PARTITION BY track_id, clip_no ORDER BY beat_no) AS gap FROM placed)
    GROUP BY track_id, clip_no
)
SELECT clips.*, clips.bpm / tracks.bpm AS tempo_ratio FROM clips JOIN ({TRACK_TEMPO_SQL}) tracks USING (track_id)
"""


def tempo_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each track's tempo from the lag that maximises its onset autocorrelation."""
    return beat_tracking.tempo_by_autocorrelation(_load_onsets(spark, data_dir))


TEMPO_AUTOCORRELATION_SQL = f"""
WITH grid AS (
    SELECT track_id, floor(t * 20 + 0.5)::BIGINT AS n, max(strength) AS s FROM {FRAMES} GROUP BY ALL
), shifted AS (SELECT track_id, n + lag AS n, s AS earlier, lag FROM (SELECT *, unnest(range(5, 21)) AS lag FROM grid)
), best AS (
    SELECT track_id, lag, sum(s * earlier) AS score FROM grid JOIN shifted USING (track_id, n)
    GROUP BY track_id, lag HAVING score > 0
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY score DESC, lag) = 1
)
SELECT track_id, lag::INT AS best_lag, 1200 / lag AS bpm, score / sum(s * s) AS regularity
FROM grid LEFT JOIN best USING (track_id) GROUP BY track_id, lag, score
"""


def steady_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's regularly spaced beats, excluding the off-beat peaks that ``beat_times`` includes."""
    return beat_tracking.steady_beats(_load_onsets(spark, data_dir))


def track_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each track to its first 40 seconds and summarise the retained frames."""
    onsets_path = table_path(data_dir, ONSET_FRAMES)
    return jobs.keep_track_heads(
        spark, onsets=onsets_path, output=scratch_path(spark, "track-heads")
    ).rows


TRACK_HEADS_SQL = f"""
WITH timed AS (
    SELECT *, max(t) OVER track - min(t) OVER track AS duration_s,
           duration_s > 0 AND round(t - min(t) OVER track, 3) < 40 AS kept
    FROM {FRAMES} WINDOW track AS (PARTITION BY track_id)
)
SELECT track_id, duration_s, least(duration_s, 40) AS kept_s, if(duration_s = 0, 'failed', 'ok') AS status,
       count(*) FILTER (kept) AS kept_frames, avg(strength) FILTER (kept) AS mean_strength
FROM timed GROUP BY track_id, duration_s
"""


def beat_coverage(
    spark: SparkSession,
    data_dir: str,
    audio_folder: str = Folder.SELECTED,
    report_folder: str = Folder.BEAT_REPORTS,
) -> DataFrame:
    """Count audio files (the selected ones by default) by beat report state: done, pending or no signal."""
    tracks_df = beat_reports.audio_tracks(
        load(spark, data_dir, STORED_FILES), audio_folder, report_folder
    )
    return beat_reports.coverage(tracks_df, _load_onsets(spark, data_dir))


BEAT_COVERAGE_SQL = f"""
SELECT beat_state, count(file_id) AS files, files / nullif(sum(files) OVER (), 0) AS share
FROM (SELECT unnest(['done', 'pending', 'no_signal']) AS beat_state) LEFT JOIN {_AUDIO_STATES} USING (beat_state)
GROUP BY beat_state
"""


def beat_extraction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write beat reports for files that lack one and return the report lines."""
    return jobs.write_beat_reports(
        spark,
        listing=table_path(data_dir, STORED_FILES),
        onsets=table_path(data_dir, ONSET_FRAMES),
        output=scratch_path(spark, "beat-reports"),
    ).rows


BEAT_EXTRACTION_JOB_SQL = f"""
WITH due AS (
    SELECT * FROM {_AUDIO_STATES} WHERE beat_state = 'pending'
    QUALIFY file_id = min(file_id) OVER (PARTITION BY result_name)
)
SELECT result_name, unnest(range(1, 5)) AS line_no, file_id, unnest([
    'Arquivo: ' || file_name, 'BPM Estimado: ' || coalesce(printf('%.2f', bpm), 'N/D'), repeat('=', 30),
    'Tempos das Batidas (em segundos):'
]) AS line
FROM due JOIN ({TRACK_TEMPO_SQL}) ON track_id = file_id
UNION ALL
SELECT result_name, beat_no + 4, file_id, printf('%.4f', beat_s) FROM due JOIN ({BEAT_TIMES_SQL}) ON track_id = file_id
"""


def _load_onsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_onsets(spark, table_path(data_dir, ONSET_FRAMES))

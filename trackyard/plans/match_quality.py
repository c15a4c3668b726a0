"""Queries that measure how well downloaded videos match the requested songs."""

from pyspark.sql import DataFrame, SparkSession

from trackyard.functions.similarity import quality_band
from trackyard.functions.text import NOISE_WORDS
from trackyard.jobs import catalogue as jobs
from trackyard.operators import match_quality
from trackyard.plans.sql_parts import collapse_whitespace_sql
from trackyard.sources.schemas import DOWNLOAD_REPORT
from trackyard.sources.scratch import scratch_path
from trackyard.sources.tables import load, table_path


def _clean_sql(expr: str) -> str:
    expr = f"lower(coalesce({expr}, ''))"
    for pattern in (
        *NOISE_WORDS,
        r"\[.*?\]",
        r"\(.*?\)",
        r"[^\p{L}\p{N}_\t-\r\x{85}\p{Z}]",
    ):
        expr = f"regexp_replace({expr}, '{pattern}', '', 'g')"
    return collapse_whitespace_sql(expr)


def scores_sql(relation: str) -> str:
    """Build a subquery that adds the normalised text columns and ``similaridade`` to ``relation``.

    The score uses the standard dynamic programming algorithm for the longest common subsequence.
    """
    return rf"""(
WITH cleaned AS (
    SELECT *, {_clean_sql("texto_buscado")} AS busca_limpa, {_clean_sql("titulo_video_encontrado")} AS titulo_limpo
    FROM {relation}
), sets AS (
    SELECT *,
           list_distinct(regexp_extract_all(regexp_replace(busca_limpa, '[\x80-\xff]', '', 'g'), '[^ ]+')) AS a,
           list_distinct(regexp_extract_all(regexp_replace(titulo_limpo, '[\x80-\xff]', '', 'g'), '[^ ]+')) AS b
    FROM cleaned
), parts AS (
    SELECT * EXCLUDE (a, b), list_sort([w FOR w IN a IF list_contains(b, w)]) AS shared,
           list_sort([w FOR w IN a IF NOT list_contains(b, w)]) AS only_a,
           list_sort([w FOR w IN b IF NOT list_contains(a, w)]) AS only_b
    FROM sets
), texts AS (
    SELECT * EXCLUDE (shared, only_a, only_b), coalesce(array_to_string(shared, ' '), '') AS i,
           coalesce(array_to_string(shared || only_a, ' '), '') AS x,
           coalesce(array_to_string(shared || only_b, ' '), '') AS y
    FROM parts
), compared AS (
    SELECT *, list_reduce(
        [[p] FOR p IN range(1, length(x) + 1)],
        lambda above, p: list_reduce(
            [[q] FOR q IN range(1, length(y) + 1)],
            lambda line, q: list_append(
                line, if(x[p[1]] = y[q[1]], above[q[1]] + 1, greatest(line[-1], above[q[1] + 1]))
            ),
            [0::BIGINT]
        ),
        [0::BIGINT FOR q IN range(length(y) + 1)]
    )[-1] AS common
    FROM texts
)
SELECT * EXCLUDE (i, x, y, common), if(x = '' OR y = '', 0, round_even(greatest(
    200 * length(i) / (length(i) + length(x)),
    200 * length(i) / (length(i) + length(y)),
    200 * common / (length(x) + length(y))
), 0))::INT AS similaridade
FROM compared
)"""


_VERIFIED = scores_sql(
    "(SELECT * FROM download_report WHERE status IN ('Sucesso (Verificado)', 'Falha (erro no download)'))"
)


def _report(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, DOWNLOAD_REPORT)


def report_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count report rows by status, before and after download errors are reclassified as verified."""
    return match_quality.count_by_status(load(spark, data_dir, DOWNLOAD_REPORT))


REPORT_STATUS_COUNTS_SQL = """
WITH sides AS (
    SELECT status, 1 AS earlier, 0 AS later FROM download_report
    UNION ALL SELECT if(status = 'Falha (erro no download)', 'Sucesso (Verificado)', status), 0, 1 FROM download_report
)
SELECT status, sum(earlier)::BIGINT AS rows_before, sum(later)::BIGINT AS rows_after,
       (row_number() OVER (ORDER BY sum(later) DESC, status))::INT AS place
FROM sides GROUP BY status
"""


def clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the search text and video title of each report row for comparison."""
    return match_quality.with_clean_titles(_report(spark, data_dir)).select(
        "row_id", "busca_limpa", "titulo_limpo"
    )


CLEAN_TITLES_SQL = (
    f"SELECT row_id, busca_limpa, titulo_limpo FROM {scores_sql('download_report')}"
)


def title_match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the title similarity score and quality band for each report row."""
    scored_df = match_quality.with_scores(_report(spark, data_dir))
    return scored_df.select(
        "row_id",
        "similaridade",
        quality_band(scored_df.similaridade).alias("qualidade"),
    )


TITLE_MATCH_SCORES_SQL = f"""
SELECT row_id, similaridade,
       CASE WHEN similaridade < 60 THEN 'Ruim (<60)' WHEN similaridade < 85 THEN 'Razoável (60-85)'
            ELSE 'Bom (>85)' END AS qualidade
FROM {scores_sql("download_report")}
"""


def match_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job and return the verified downloads whose title closely matches the search text."""
    report_path = table_path(data_dir, DOWNLOAD_REPORT)
    return jobs.score_matches(
        spark, report=report_path, output=scratch_path(spark, "match-quality")
    ).rows


MATCH_QUALITY_JOB_SQL = f"""
SELECT row_id, texto_buscado, titulo_video_encontrado, 'Sucesso (Verificado)' AS status,
       busca_limpa, titulo_limpo, similaridade
FROM {_VERIFIED} WHERE similaridade > 85
"""


def match_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all verified downloads by descending similarity score."""
    return match_quality.rank_matches(
        match_quality.verified_scores(_report(spark, data_dir))
    )


MATCH_RANKING_SQL = f"""
SELECT row_id, row_number() OVER (ORDER BY similaridade DESC, row_id) AS place,
       texto_buscado, titulo_video_encontrado, similaridade
FROM {_VERIFIED}
"""


def quality_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of good, fair and poor matches among verified downloads."""
    return match_quality.compute_quality_shares(
        match_quality.verified_scores(_report(spark, data_dir))
    )


QUALITY_SHARES_SQL = f"""
WITH counts AS (
    SELECT categoria, count(similaridade) AS songs, nullif(sum(songs) OVER (), 0) AS total
    FROM (VALUES ('Boas (>85)', 86, 100), ('Razoáveis (60-85)', 60, 85), ('Ruins (<60)', 0, 59))
        AS bands(categoria, lo, hi)
    LEFT JOIN {_VERIFIED} ON similaridade BETWEEN lo AND hi GROUP BY categoria
)
SELECT categoria, songs, songs / total AS share, printf('%.1f%%', floor(songs * 1000 / total + 0.5) / 10) AS share_label
FROM counts
"""


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin histogram of similarity scores for verified downloads."""
    return match_quality.compute_score_histogram(
        match_quality.verified_scores(_report(spark, data_dir))
    )


SCORE_HISTOGRAM_SQL = f"""
WITH scores AS MATERIALIZED (SELECT similaridade AS s FROM {_VERIFIED}), span AS (
    SELECT if(min(s) = max(s), 0.5, 0) AS pad, min(s) - pad AS lo, max(s) + pad AS hi FROM scores HAVING count(*) > 0
), bins AS (
    SELECT n::INT AS bin_no, lo + (hi - lo) * 0.05 * (n - 1) AS low, lo + (hi - lo) * 0.05 * n AS high
    FROM (SELECT *, unnest(range(1, 21)) AS n FROM span)
)
SELECT bin_no, low::DOUBLE AS bin_low, high::DOUBLE AS bin_high, count(s) AS songs
FROM bins LEFT JOIN scores ON s >= low AND (s < high OR bin_no = 20) GROUP BY ALL
"""


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Gaussian kernel density estimate to overlay on the score histogram."""
    return match_quality.density(
        match_quality.verified_scores(_report(spark, data_dir))
    )


SCORE_DENSITY_SQL = f"""
WITH summary AS (
    SELECT list(similaridade) AS scores, min(similaridade) AS lo, max(similaridade) AS hi, count(*) AS n,
           stddev_samp(similaridade) * pow(greatest(n, 1), -0.2) AS h
    FROM {_VERIFIED}
), points AS (
    SELECT *, lo + (hi - lo) * (point_no - 1) / 199 AS score
    FROM (SELECT *, unnest(range(1, 201))::INT AS point_no FROM summary WHERE lo < hi)
), smooth AS (
    SELECT *, list_avg([exp(-pow((score - s) / h, 2) / 2) FOR s IN scores]) / (h * sqrt(2 * pi())) AS density
    FROM points
)
SELECT point_no, score, density, density * n * (hi - lo) / 20 AS curve FROM smooth
"""


def match_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each report row's video is the requested song."""
    report_path = table_path(data_dir, DOWNLOAD_REPORT)
    return jobs.learn_matches(
        spark, report=report_path, output=scratch_path(spark, "match-model")
    ).rows

"""Queries on the stored video searches."""

from pyspark.sql import DataFrame, SparkSession

from trackyard.operators import searches
from trackyard.plans.match_quality import scores_sql
from trackyard.plans.sql_parts import FIRST_LINK, distinct_words_sql
from trackyard.sources.schemas import SONG_CATALOGUE, VIDEO_SEARCHES
from trackyard.sources.tables import load

_HITS = """(
    SELECT search_id, search_text, n, hit.link AS link, hit.title AS title
    FROM (SELECT *, unnest(hits) AS hit, generate_subscripts(hits, 1) AS n FROM video_searches)
)"""


def best_hit_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-scoring hit per search, to identify searches whose first hit was not the best match."""
    return searches.select_best_hits(load(spark, data_dir, VIDEO_SEARCHES))


_LINKED_HITS = f"""(
    SELECT *, search_text AS texto_buscado, title AS titulo_video_encontrado FROM {_HITS} WHERE link IS NOT NULL
)"""
BEST_HIT_BY_SCORE_SQL = f"""
SELECT search_id, n::INT AS hit_no, link AS video_url, similaridade AS best_score,
       first(similaridade) OVER (PARTITION BY search_id ORDER BY n) AS first_score
FROM {scores_sql(_LINKED_HITS)}
QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY similaridade DESC, n) = 1
"""


def shared_video_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find videos that are the first search hit for more than one song."""
    return searches.find_shared_videos(load(spark, data_dir, VIDEO_SEARCHES))


SHARED_VIDEO_CONFLICTS_SQL = f"""
SELECT video_url, count(DISTINCT song) AS songs, count(*) AS searches, min(song) AS first_song, max(song) AS last_song
FROM (SELECT {FIRST_LINK} AS video_url, regexp_replace(search_text, ' audio$', '') AS song FROM video_searches)
WHERE video_url IS NOT NULL GROUP BY video_url HAVING songs > 1
"""


def linked_search_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of songs whose search results share videos."""
    return searches.find_connected_song_groups(load(spark, data_dir, VIDEO_SEARCHES))


def title_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the best-matching video for each catalogue song from all collected titles."""
    catalogue_df = load(spark, data_dir, SONG_CATALOGUE)
    return searches.retrieve_videos(catalogue_df, load(spark, data_dir, VIDEO_SEARCHES))


TITLE_RETRIEVAL_SQL = f"""
WITH videos AS (
    SELECT *, {distinct_words_sql("title")} AS words
    FROM (SELECT DISTINCT link, title FROM {_HITS} WHERE link IS NOT NULL AND title IS NOT NULL)
), songs AS (SELECT row_id, {distinct_words_sql("titulo")} AS wanted, {distinct_words_sql("autor")} AS authors FROM song_catalogue)
SELECT row_id, link AS video_url, title AS video_title,
       if(link IS NULL, NULL, len(list_intersect(authors, words)))::INT AS author_words
FROM songs LEFT JOIN (SELECT *, unnest(words) AS word FROM videos) ON word = wanted[1] AND list_has_all(words, wanted)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY author_words DESC, len(words), link, title) = 1
"""


def approx_title_noise_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words in at least 1% of video titles, as candidate stop words for title cleaning."""
    return searches.find_frequent_words(load(spark, data_dir, VIDEO_SEARCHES))


APPROX_TITLE_NOISE_WORDS_SQL = f"""
SELECT word, count(*) AS titles FROM (SELECT unnest({distinct_words_sql("title")}) AS word FROM {_HITS})
GROUP BY word HAVING titles * 100 >= (SELECT count(title) FROM {_HITS})
"""

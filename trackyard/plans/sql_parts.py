"""SQL fragments shared across queries."""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"

SONG_KEY = "replace(song || '-' || artist, ' ', '')"
FIRST_LINK = "nullif(hits[1].link, '')"
USABLE_LATENT = (
    "len(latent) = 64 AND len(list_filter(latent, lambda x: isfinite(x))) = 64"
)
SUCCESSFUL_FETCHES = """(
    SELECT * FROM fetch_log
    WHERE error_text IS NULL AND size_bytes <= 52428800 AND isfinite(duration_s) AND duration_s > 0
)"""
LATEST_SEARCHES = "(SELECT * FROM video_searches QUALIFY search_id = max(search_id) OVER (PARTITION BY search_text))"
LATEST_LOOKUPS = "(SELECT * FROM artist_lookups QUALIFY lookup_id = max(lookup_id) OVER (PARTITION BY artist))"
FRAMES = """(
    SELECT track_id, t, max(strength) AS strength FROM onset_frames
    WHERE isfinite(t) AND isfinite(strength) GROUP BY ALL
)"""


def trim_sql(expr: str) -> str:
    return f"regexp_replace(coalesce({expr}, ''), '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def collapse_whitespace_sql(expr: str) -> str:
    return f"trim(regexp_replace({expr}, '{_WHITESPACE_PATTERN}+', ' ', 'g'), ' ')"


def mp3_name(expr: str) -> str:
    return rf"""left(regexp_replace({expr}, '[\\/*?:"<>|]', '', 'g'), 150) || '.mp3'"""


def distinct_words_sql(expr: str) -> str:
    return rf"list_distinct(regexp_extract_all(lower(coalesce({expr}, '')), '[\p{{L}}\p{{N}}]+'))"

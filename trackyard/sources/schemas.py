"""Explicit schemas for all input tables. Schemas are never inferred from the data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Table:
    """A table's name and typed columns.

    ``aliases`` maps alternative CSV header names to column names, and ``optional`` lists the columns
    that a file may omit.
    """

    name: str
    columns: Mapping[str, str]
    aliases: Mapping[str, str] = field(default_factory=dict)
    optional: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{column}` {data_type}" for column, data_type in self.columns.items()
        )

    def with_headers(self, headers: Mapping[str, str]) -> Table:
        """Return a copy with additional aliases. ``headers`` maps CSV header names to column names."""
        return replace(
            self,
            aliases={
                **self.aliases,
                **{name.lower(): column for name, column in headers.items()},
            },
        )


YEARLY_CHART = Table(
    "yearly_chart",
    {
        "row_id": "bigint",
        "chart_id": "bigint",
        "market": "string",
        "chart_year": "int",
        "chart_pos": "int",
        "song": "string",
        "artist": "string",
        "country": "string",
        "genre": "string",
    },
    aliases={"year": "chart_year", "position": "chart_pos"},
    optional=("row_id", "chart_id", "market", "country", "genre"),
)

WEEKLY_CHART = Table(
    "weekly_chart",
    {
        "chart_id": "bigint",
        "market": "string",
        "chart_date": "date",
        "chart_rank": "int",
        "song": "string",
        "artist": "string",
        "weeks_on_board": "int",
        "received_at": "timestamp_ntz",
    },
    aliases={
        "date": "chart_date",
        "rank": "chart_rank",
        "weeks-on-board": "weeks_on_board",
    },
    optional=("chart_id", "market", "received_at"),
)

ARTIST_LOOKUPS = Table(
    "artist_lookups",
    {
        "lookup_id": "bigint",
        "artist": "string",
        "looked_up_at": "timestamp_ntz",
        "hits": (
            "array<struct<name:string, area:struct<name:string, parent:string>, "
            "tags:array<struct<name:string>>>>"
        ),
    },
)

SITE_PAGES = Table(
    "site_pages",
    {
        "page_id": "bigint",
        "url": "string",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "html": "string",
    },
)

SONG_CATALOGUE = Table(
    "song_catalogue",
    {"row_id": "bigint", "titulo": "string", "autor": "string", "ano": "string"},
    optional=("row_id", "ano"),
)

VIDEO_SEARCHES = Table(
    "video_searches",
    {
        "search_id": "bigint",
        "search_text": "string",
        "searched_at": "timestamp_ntz",
        "hits": "array<struct<link:string, title:string>>",
    },
)

PLAYLISTS = Table(
    "playlists",
    {"playlist_url": "string", "entries": "array<struct<url:string, title:string>>"},
)

PLAYLIST_VIDEOS = Table(
    "playlist_videos",
    {"url": "string", "title": "string", "playlist_url": "string"},
    optional=("playlist_url",),
)

FETCH_LOG = Table(
    "fetch_log",
    {
        "fetch_id": "bigint",
        "video_url": "string",
        "fetched_at": "timestamp_ntz",
        "logged_at": "timestamp_ntz",
        "error_text": "string",
        "size_bytes": "bigint",
        "duration_s": "double",
    },
)

DOWNLOAD_REPORT = Table(
    "download_report",
    {
        "row_id": "bigint",
        "texto_buscado": "string",
        "titulo_video_encontrado": "string",
        "status": "string",
        "logged_at": "timestamp_ntz",
        "checked_ok": "boolean",
    },
    optional=("row_id", "logged_at", "checked_ok"),
)

STORED_FILES = Table(
    "stored_files",
    {
        "file_id": "bigint",
        "folder": "string",
        "file_name": "string",
        "is_dir": "boolean",
        "size_bytes": "bigint",
        "modified_at": "timestamp_ntz",
        "duration_s": "double",
        "wav": "binary",
    },
    optional=("duration_s", "wav"),
)

FILE_LIST = Table("file_list", {"filename": "string"})

ONSET_FRAMES = Table(
    "onset_frames", {"track_id": "bigint", "t": "double", "strength": "double"}
)

CLIP_LATENTS = Table(
    "clip_latents",
    {
        "clip_id": "bigint",
        "track_name": "string",
        "clip_no": "int",
        "latent": "array<float>",
    },
)

CLIP_SELECTION = Table(
    "selected_clips", {"file_id": "bigint", "folder": "string", "old_name": "string"}
)

GENRE_MODEL = Table(
    "genre_model",
    {"genre": "string", "intercept": "double", "weights": "array<double>"},
)

MATCH_MODEL = Table(
    "match_model",
    {
        "intercept": "double",
        "measures": "map<string, double>",
        "word_buckets": "map<int, double>",
    },
)

# Tables stored in a data directory. The others are intermediate tables passed between jobs.
STORED_TABLES = (
    YEARLY_CHART,
    WEEKLY_CHART,
    ARTIST_LOOKUPS,
    SITE_PAGES,
    SONG_CATALOGUE,
    VIDEO_SEARCHES,
    PLAYLISTS,
    FETCH_LOG,
    DOWNLOAD_REPORT,
    STORED_FILES,
    ONSET_FRAMES,
    CLIP_LATENTS,
)

"""Small synthetic tables covering edge cases: nulls, ties, boundary values and duplicates."""

from datetime import date, timedelta

from tests.builders import at, hits, make_records
from trackyard.conventions import MAX_AUDIO_BYTES, Folder, Status

NAN, INF = float("nan"), float("inf")
US, NBSP = "United States", "\u00a0"


def week_date(week_offset: int, days: int = 0) -> date:
    return date(2022, 12, 17) + timedelta(weeks=week_offset, days=days)


def make_artist_hit(area=None, parent=None, *tags):
    return {
        "area": area and {"name": area, "parent": parent},
        "tags": [tag and {"name": tag} for tag in tags],
    }


YEARLY_CHART = make_records(
    "market chart_year chart_pos song artist country genre",
    *[("Brazil", 1969, 1, "Blue Sky", "Ann Lee", US, "pop")] * 3,
    ("Brazil", 1970, 2, "Blue Sky", "Ann Lee", US, "Pop"),
    ("Brazil", 1970, None, "blue sky", "ANN LEE", US, "hip hop"),
    *[("Brazil", None, None, None, None, None, None)] * 2,
    ("Brazil", 1959, 0, "None", "NA", "Brazil", "samba"),
    ("Brazil", 2029, 101, "1999", "", "Brazil", "folk"),
    ("Brazil", 2030, 10, "", "Banda Zuvelimbra", "Brazil", "all"),
    ("Brazil", 2010, 1, "Dr. No", "Bo", "Unknown", "Unknown"),
    ("Brazil", 2019, 1, "A/B", "Bo", US, "jazz"),
    ("Brazil", 2019, 3, "Late", "Bo", None, "rock"),
    ("Brazil", 2019, 4, None, "Bo", "Rio", None),
    ("Brazil", 2019, 5, f"Blue{NBSP}Sky", "Ann Lee", "Unknown", None),
    ("Germany", 1970, 1, 'Say "hi",\r\n\\now ', " Cy", "Zimbabwe", "rap"),
    ("Germany", 1970, 2, "Ночь", "Cy", "Brazil", "funk"),
    ("Germany", 1970, 3, "Big", "Cy", "Brazil", "funk"),
    ("Germany", 1971, 1, "Tie", "Di", US, "rock"),
    ("Germany", 1971, 2, "Tie 2", "Di", "Germany", "Unknown"),
    ("Germany", -5, 2, "Old", "Ed", US, "pop"),
    ("Australia", 1970, 1, "Lone", "Ed", "Unknown", "pop"),
    (US, 1970, 1, "Home", "Banda Zuvelimbra", US, "rock"),
)

WEEKLY_CHART = make_records(
    "chart_id market chart_date chart_rank song artist weeks_on_board received_at",
    *[(1, US, week_date(0), 1, "Blue Sky", "Ann Lee", 1, at(0))] * 3,
    (1, US, week_date(0), 5, "Blue Sky", "Ann Lee", 1, at(0, microseconds=1)),
    (1, US, week_date(0), 5, "Blue Sky", "Ann Lee", 1, at(0, microseconds=2)),
    (1, US, week_date(1), 100, "Blue Sky", "Ann Lee", 2, at(1)),
    (1, US, week_date(2, days=1), 3, "Blue Sky", "Ann Lee", 3, at(2)),
    (1, US, week_date(2, days=1), 3, "Correction", None, 3, at(2)),
    (1, US, week_date(2, days=1), 3, None, "Zed", None, at(2)),
    (1, US, week_date(1), 0, "Zero", "Bo", 0, at(3)),
    *[(1, US, None, 101, "Undated", "Bo", None, at(4))] * 2,
    (1, US, week_date(1), None, "Unranked", "Bo", 7, at(5)),
    (1, US, week_date(1), 2, f" {NBSP}", "Bo", 1, at(6)),
    (1, US, week_date(1), 4, "Local", "", 1, at(6)),
    (2, "Brazil", week_date(3), 1, "BLUE  SKY", "ann lee", 1, at(7)),
    (2, "Brazil", week_date(0), 2, "Unranked", "Bo", 1, at(8)),
    (2, "Brazil", week_date(2), 2, "Zero", "Bo", 1, at(8)),
    (3, "Germany", week_date(3), 1, "Blue Sky", "Ann Lee", 1, at(9)),
    *[
        (
            3,
            "Germany",
            week_date(4),
            rank,
            f"Song {rank}",
            f"Band {rank % 12}",
            rank,
            at(9),
        )
        for rank in range(1, 15)
    ],
)

ARTIST_LOOKUPS = make_records(
    "artist hits",
    (
        "Ann Lee",
        [make_artist_hit("Austin", "Texas", "pop"), make_artist_hit("Texas", US)],
    ),
    ("Ann Lee", []),
    (
        "Bo",
        [make_artist_hit("Rio", "Brazil", "seen live", None, f"{NBSP}Hip-Hop ", "rap")],
    ),
    ("Bo", None),
    ("Cy", [make_artist_hit("Rio", "Argentina", "Unknown")]),
    (
        "Cy",
        [
            make_artist_hit(None, None, None, "rock"),
            make_artist_hit("Rio", None),
            make_artist_hit("Rio", None),
        ],
    ),
    (
        "Di",
        [
            None,
            make_artist_hit("North", "South"),
            make_artist_hit("South", "North"),
            make_artist_hit("Tail", "North"),
        ],
    ),
    ("Ed", [make_artist_hit("Unknown", "Unknown")]),
    ("Never Charted", None),
)

SONG_CATALOGUE = make_records(
    "titulo autor ano",
    *[("Blue Bossa", "Kay Dee / Other", "1963")] * 2,
    ("Blue Bossa", "Kay Dee / Other", "1963.0"),
    (f"{NBSP}Blue Bossa? ", "Kay Dee", None),
    *[("Solo", None, None)] * 2,
    ("Solo", "", None),
    ("Second Try", f" {NBSP}", "19??"),
    ("Failed Call", None, None),
    ("No Link", None, None),
    ("Odd - Title", "/A", None),
    ("😀" * 149 + 'x<>:"y', None, None),
    (None, "Kay Dee", "1950"),
    (" \t", None, None),
    ("Título Vazio", None, None),
    ("???", "Dee", None),
)

VIDEO_SEARCHES = make_records(
    "search_text searched_at hits",
    ("Blue Bossa Kay Dee audio", at(0), hits(("old", "Blue Bossa"))),
    (
        "Blue Bossa Kay Dee audio",
        at(0),
        hits(("good", "Bossa, blue (Kay Dee)"), ("b", "Blue Bossa Kay Dee")),
    ),
    ("Blue Bossa Kay Dee", at(0), hits(("plain", "Blue Bossa Other Dee lesson"))),
    ("Solo", at(-10), hits(("good", "Solo"), ("a", "Solo"))),
    ("Second Try audio", at(5), hits(("good", "Stale"))),
    ("Second Try audio", at(5), []),
    ("Second Try", at(10), hits(("large", None))),
    ("Failed Call audio", at(0), None),
    ("Failed Call", at(0, microseconds=1), hits(("good", "Failed Call"))),
    ("No Link audio", at(0), hits(("", "No Link"), (None, "No Link"), ("c", None))),
    ("No Link", at(0), hits(None, ("good", "No Link"))),
    ("Odd - Title  audio", at(-125), hits(("midnight", "Odd Title"))),
    ("Título Vazio audio", at(0), hits(("limit", "Título Vazio"))),
    ("Late-Bo", at(0), hits(("limit", "Late"))),
    ("Dr.No-Bo", at(0), hits(("good", "No"))),
    ("A/B-Bo", at(0), hits(("good", "AB"))),
    ("nan-Bo", at(0), hits(("good", "Nothing"))),
    ("Big-Cy", at(0), hits(("large", "Big"))),
    ("Tie-Di", at(0), hits(("silent", "Tie"))),
    ("Solo audio audio", at(0), hits(("silent", "Twice"))),
)

FETCH_LOG = make_records(
    "fetch_id video_url fetched_at error_text size_bytes duration_s",
    *[(1, "good", at(0), None, 100, 200.0)] * 2,
    (2, "good", at(10), None, 100, 12.5),
    (4, "good", at(20), None, None, 3.0),
    (3, "good", at(20), "HTTP 403", None, None),
    (5, "good", at(30, microseconds=1), "", 100, 5.0),
    (6, "limit", at(59, seconds=59.5), None, MAX_AUDIO_BYTES, 41.0),
    (7, "large", at(60), None, MAX_AUDIO_BYTES + 1, 41.0),
    (8, "silent", at(1), None, 10, 0.0),
    (9, "silent", at(2), None, 10, NAN),
    (10, "silent", at(3), None, 10, INF),
    (11, "midnight", at(-118), None, 10, -1.0),
    (12, "", at(0), None, 10, 10.0),
)

PLAYLISTS = make_records(
    "playlist_url entries",
    *[
        (
            "one",
            [
                {"url": " good ", "title": f"A/B: c{NBSP}"},
                None,
                {"url": None, "title": None},
            ],
        )
    ]
    * 2,
    (
        "two",
        [
            {"url": "large", "title": "Big"},
            {"url": "good", "title": " "},
            {"url": "", "title": "No url"},
        ],
    ),
    ("empty", []),
    ("failed", None),
)

DOWNLOAD_REPORT = make_records(
    "texto_buscado titulo_video_encontrado status logged_at",
    *[
        (
            "Blue Bossa Kay Dee",
            "Kay Dee - Blue Bossa (Official Video) [HD]",
            Status.DOWNLOAD_ERROR,
            at(5),
        )
    ]
    * 2,
    ("Blue Bossa Kay Dee", "Blue Monk", Status.SUCCESS, at(1)),
    ("Solo", "solo LIVE", Status.VERIFIED, at(1)),
    ("Second Try", "Second Try", Status.SUCCESS, at(1)),
    ("Failed Call", None, Status.NOT_FOUND, at(1)),
    ("Título Vazio", None, Status.NO_TITLE, at(1)),
    (None, "Anything", Status.VERIFIED, at(1)),
    ("abcdefghijklmnopqrst", "abcdefghijklmnopqxyz", Status.VERIFIED, at(1)),
    ("abcde", "abcxy", Status.VERIFIED, at(1)),
    ("abcdefgh", "aijklmno", Status.VERIFIED, at(1)),
    ("São Paulo", f"so{NBSP}paulo (a\nb) [c) d] x² e\u0301", Status.VERIFIED, at(1)),
    ("é", "é", Status.VERIFIED, at(1)),
    ("Official Audio", "", Status.BLANK_ENTRY, at(1)),
)

_CLIPS = f"{Folder.WITH_AUTHOR}/faixas_divididas"
_OTHER_CLIPS = f"{Folder.TITLE_ONLY}/_divididas"
_SELECTED_FOLDER = "faixas_com_boa_similaridade"
_FILES = {
    _SELECTED_FOLDER: [
        "a.mp3",
        "a.wav",
        "b.ogg",
        "c.flac",
        "done.mp3",
        "mute.mp3",
        "loud.MP3",
        "50% a:b.mp3",
    ],
    Folder.BEAT_REPORTS: ["done.txt", "orphan.txt"],
    Folder.CHART_AUDIO: [
        "BlueSky-AnnLee.mp3",
        "BlueSky-AnnLee.x.webm",
        "Dr.No-Bo.mp3",
        "nan-nan",
        ".mp3",
        "1999-.",
    ],
    Folder.WITH_AUTHOR: [
        "temp_Blue Bossa - Kay Dee.mp3",
        "temp_Blue Bossa - Kay Dee.webm",
        "temp_Blue Bossa - Kay Dee.webm.part",
        "temp_Solo.m4a",
        "temp_Solo.MP3",
        "temp_plain",
    ],
    Folder.TITLE_ONLY: ["Solo.mp3", "temp_Solo.mp3", "temp_temp_Failed Call.mp3"],
    _CLIPS: [
        "temp_Blue Bossa - Kay Dee_parte_000.mp3",
        "Blue Bossa - Kay Dee_parte_1000.mp3",
        "Solo_parte_.mp3",
    ],
    _OTHER_CLIPS: [
        "Blue Bossa - Kay Dee_parte_000.mp3",
        "Solo_parte_001.mp3",
        "temp_temp_Solo_parte_002.mp3",
    ],
}
STORED_FILES = [
    {"folder": folder, "file_name": name, "size_bytes": len(name)}
    for folder, names in _FILES.items()
    for name in names
] + make_records(
    "folder file_name is_dir size_bytes",
    (Folder.CHART_AUDIO, "Late-Bo", True, 0),
    (Folder.TITLE_ONLY, "temp_Second Try.mp3", True, 0),
    (_SELECTED_FOLDER, "folder.mp3", True, 0),
    (f"old/{_SELECTED_FOLDER}", "done.ogg", False, 0),
    (f"{Folder.TITLE_ONLY}/deeper/faixas_divididas", "Solo_parte_007.mp3", False, 0),
    ("faixas_divididas", "Solo_parte_008.mp3", False, 0),
)
_FILE_IDS = {row["file_name"]: file_id for file_id, row in enumerate(STORED_FILES, 1)}

_STRENGTHS = {
    2: [9, 0, 2, 2, 2, 0, 1, 0, 0, 3, 1, 4],
    3: [0, 1, 0],
    4: [5],
    5: [0, 0, 0, 0, 0, 0, 0],
    6: [None, NAN, INF],
    8: [(step * step) % 11 for step in range(900)],
}
ONSET_FRAMES = make_records(
    "track_id t strength",
    *[
        (track, 0.35 + step / 20, value)
        for track, values in _STRENGTHS.items()
        for step, value in enumerate(values)
    ],
    *[(3, 0.35, 0.5)] * 2,
    (3, NAN, 1.0),
    (3, INF, 1.0),
    *[
        (99, t, value)
        for t, value in [
            (-1, 0),
            (599.95, 2),
            (600, 2),
            (1300, 1),
            (1900, 3),
            (5000, 1),
            (5001, 2),
        ]
    ],
)

_VECTOR = [float(i) for i in range(64)]
CLIP_LATENTS = make_records(
    "clip_id track_name clip_no latent",
    (_FILE_IDS["temp_Blue Bossa - Kay Dee_parte_000.mp3"], "A/B", 0, [0.0] * 64),
    (_FILE_IDS["Blue Bossa - Kay Dee_parte_000.mp3"], "A/B", 0, _VECTOR),
    (
        _FILE_IDS["Blue Bossa - Kay Dee_parte_1000.mp3"],
        "A/B",
        1000,
        [*_VECTOR[1:], NAN],
    ),
    (_FILE_IDS["Solo_parte_001.mp3"], "Solo", 1, [None, *_VECTOR[1:]]),
    (901, "A/B", 1000, _VECTOR),
    (902, "Solo", 2, [-INF, *_VECTOR[1:]]),
    (903, "Solo", 3, _VECTOR[1:]),
    (904, "Solo", 4, []),
    (905, "Solo", 5, None),
)

TABLES = {
    "yearly_chart": YEARLY_CHART,
    "weekly_chart": WEEKLY_CHART,
    "artist_lookups": ARTIST_LOOKUPS,
    "song_catalogue": SONG_CATALOGUE,
    "video_searches": VIDEO_SEARCHES,
    "fetch_log": FETCH_LOG,
    "playlists": PLAYLISTS,
    "download_report": DOWNLOAD_REPORT,
    "stored_files": STORED_FILES,
    "onset_frames": ONSET_FRAMES,
    "clip_latents": CLIP_LATENTS,
}

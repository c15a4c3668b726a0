"""Column expressions for the song keys, search texts and file names used as join keys."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_replace,
    replace,
    substring,
    substring_index,
    translate,
)

from trackyard.conventions import (
    AUDIO_EXTENSIONS,
    AUDIO_SEARCH_SUFFIX,
    CLIP_EXTENSION,
    CLIP_MARKER,
    TEMP_PREFIX,
)
from trackyard.functions.numbers import zero_padded

# Characters not allowed in file names, and the length at which names are truncated.
UNSAFE_CHARACTERS = '\\/*?:"<>|'
MAX_NAME_LENGTH = 150

_AUDIO_ENDING = "(?:" + "|".join(map(re.escape, AUDIO_EXTENSIONS)) + r")\z"


def song_key(song: Column, artist: Column, null_as: str | None = None) -> Column:
    """Build a ``Song-Artist`` key without ASCII spaces. Nulls propagate unless ``null_as`` replaces them."""
    if null_as is not None:
        song = coalesce(song, lit(null_as))
        artist = coalesce(artist, lit(null_as))
    return replace(concat(song, lit("-"), artist), lit(" "))


def short_stem(file_name: Column) -> Column:
    """Return the name before its first dot, e.g. ``Dr`` for ``Dr.A-B.mp3``."""
    return substring_index(file_name, ".", 1)


def full_stem(file_name: Column) -> Column:
    """Strip the extension, so ``Dr.A-B.mp3`` becomes ``Dr.A-B``. A leading dot does not start an extension."""
    return regexp_replace(file_name, r"(?!\A)\.[^.]*+\z", "")


def before_last_dot(file_name: Column) -> Column:
    """Strip the extension like ``full_stem``, except that ``.wav`` becomes an empty string."""
    return regexp_replace(file_name, r"\.[^.]*+\z", "")


def safe_mp3_name(name: Column) -> Column:
    """Build a download's MP3 file name by removing unsafe characters from ``name`` and truncating it."""
    return concat(
        substring(translate(name, UNSAFE_CHARACTERS, ""), 1, MAX_NAME_LENGTH),
        lit(".mp3"),
    )


def is_audio_name(file_name: Column) -> Column:
    return file_name.rlike(_AUDIO_ENDING)


def beat_report_name(file_name: Column) -> Column:
    return concat(before_last_dot(file_name), lit(".txt"))


def clip_name(track: Column, clip_no: Column, extension: str) -> Column:
    return concat(track, lit(CLIP_MARKER), zero_padded(clip_no), lit(extension))


def is_clip_name(file_name: Column, extension: str = CLIP_EXTENSION) -> Column:
    return file_name.rlike(rf"{CLIP_MARKER}[0-9]+{re.escape(extension)}\z")


def strip_clip_suffix(file_name: Column) -> Column:
    return regexp_replace(file_name, rf"{CLIP_MARKER}[0-9]+\.\w+\z", "")


def strip_temp_prefix(file_name: Column) -> Column:
    return regexp_replace(file_name, rf"\A{TEMP_PREFIX}", "")


def track_to_search_text(track: Column) -> Column:
    """Reconstruct the search text for a track saved as ``Title - Author``."""
    return replace(track, lit(" - "), lit(" "))


def searched_song(search_text: Column) -> Column:
    """Extract the song from a search text by stripping the optional audio search suffix."""
    return regexp_replace(search_text, rf"{AUDIO_SEARCH_SUFFIX}\z", "")

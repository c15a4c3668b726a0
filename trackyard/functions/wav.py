"""Parse, slice and build 16-bit PCM WAV data using only built-in Spark functions, without Python UDFs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    length,
    lit,
    lpad,
    shiftright,
    substr,
    unhex,
)

SAMPLE_BYTES = 2
FULL_SCALE = 32768

_PCM, _EXTENSIBLE = 1, 0xFFFE


def layout(wav: str) -> Column:
    """Return a struct of ``sample_rate``, ``channels``, the number of whole ``frames``, and the data ``offset``.

    The result is null unless the column holds a RIFF WAVE file of 16-bit PCM with a complete data chunk. Any number
    of chunks may precede it. ``aggregate`` cannot exit early, so chunks are scanned in batches of doubling size, and
    the remaining batches are skipped once the data chunk is found.
    """
    chunk_size = _read_uint_sql("walk.at + 4", 4)
    is_complete = (
        f"walk.at + 8 <= length(data) AND walk.at + 8 + {chunk_size} <= length(data)"
    )
    should_advance = f"{is_complete} AND {_read_word_sql('walk.at')} != binary('data')"
    next_state = f"""named_struct('at', walk.at + 8 + {chunk_size} + {chunk_size} % 2,
                            'format', if({_read_word_sql("walk.at")} = binary('fmt '), walk.at, walk.format))"""
    final_state = f"""aggregate(sequence(1, 28), named_struct('at', 12L, 'format', bigint(NULL)), (walk, power) -> if(
        {should_advance}, aggregate(sequence(1, 1 << power), walk, (walk, _) -> if({should_advance}, {next_state}, walk)), walk))"""

    def read_fmt_field(offset: int, width: int) -> str:
        return _read_uint_sql(f"walk.format + {offset}", width)

    format_size = read_fmt_field(4, 4)
    format_tag = read_fmt_field(8, 2)
    subformat = read_fmt_field(32, 2)
    channels = read_fmt_field(10, 2)
    sample_rate = read_fmt_field(12, 4)
    bit_depth = read_fmt_field(22, 2)
    is_pcm = f"""{format_size} >= 16 AND {bit_depth} = 16
        AND if({format_tag} = {_EXTENSIBLE} AND {format_size} >= 26, {subformat}, {format_tag}) = {_PCM}
        AND {channels} BETWEEN 1 AND 32767 AND {sample_rate} * {channels} BETWEEN 1 AND 2147483647"""
    layout_sql = f"""named_struct('sample_rate', int({sample_rate}), 'channels', int({channels}),
                                 'frames', {chunk_size} DIV ({channels} * {SAMPLE_BYTES}), 'offset', walk.at + 8)"""
    # Bind the column to a lambda variable: a column is copied on every read, but a lambda variable is not.
    return expr(
        f"""transform(array(`{wav}`), data -> if(
        {_read_word_sql("0")} = binary('RIFF') AND {_read_word_sql("8")} = binary('WAVE'),
        transform(array({final_state}), walk -> if({is_complete} AND {is_pcm}, {layout_sql}, NULL))[0], NULL))[0]"""
    )


def samples(
    wav: Column, wav_layout: Column, first_frame: Column, frames: Column
) -> Column:
    """Return the PCM bytes for a range of frames, given the file's ``layout``."""
    frame_bytes = wav_layout["channels"] * SAMPLE_BYTES
    start_offset = wav_layout["offset"] + first_frame * frame_bytes
    return substr(
        wav, (start_offset + 1).cast("int"), (frames * frame_bytes).cast("int")
    )


def pcm_to_wav(pcm: Column, sample_rate: Column, channels: Column) -> Column:
    """Prepend the standard 44-byte WAV header to PCM samples."""
    size = length(pcm).cast("bigint")
    frame_bytes = channels.cast("bigint") * SAMPLE_BYTES
    fields = [
        (16, 4),
        (_PCM, 2),
        (channels, 2),
        (sample_rate, 4),
        (sample_rate * frame_bytes, 4),
        (frame_bytes, 2),
    ]
    return concat(
        lit(b"RIFF"),
        _to_little_endian(size + 36, 4),
        lit(b"WAVEfmt "),
        *(
            _to_little_endian(lit(value), width)
            for value, width in [*fields, (8 * SAMPLE_BYTES, 2)]
        ),
        lit(b"data"),
        _to_little_endian(size, 4),
        pcm,
    )


def _read_word_sql(offset: str) -> str:
    return f"substr(data, {offset} + 1, 4)"


def _read_uint_sql(offset: str, width: int) -> str:
    """Build SQL that reads an unsigned little-endian integer at an offset in ``data``."""
    big_endian_bytes = ", ".join(
        f"substr(data, {offset} + {pos}, 1)" for pos in range(width, 0, -1)
    )
    return f"bigint(conv(hex(concat({big_endian_bytes})), 16, 10))"


def _to_little_endian(value: Column, width: int) -> Column:
    little_endian_bytes = (shiftright(value, 8 * pos) % 256 for pos in range(width))
    return unhex(concat(*(lpad(F.hex(byte), 2, "0") for byte in little_endian_bytes)))

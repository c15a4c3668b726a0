"""Encode and decode compressed audio by piping each file through a program that must be installed on every node."""

from __future__ import annotations

import shutil
import subprocess
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, isnull, lit, when

from trackyard.errors import InputError
from trackyard.functions import wav
from trackyard.functions.per_value import apply_elementwise

_DECODED_RATE, _DECODED_CHANNELS = 44100, 2

# Both commands read any audio format from stdin. One outputs MP3 at 192 kbit/s, the other raw 16-bit PCM.
_FFMPEG = "ffmpeg -v error -i pipe:0 -vn"
MP3_COMMAND = tuple(f"{_FFMPEG} -codec:a libmp3lame -b:a 192k -f mp3 pipe:1".split())
PCM_COMMAND = tuple(
    f"{_FFMPEG} -ar {_DECODED_RATE} -ac {_DECODED_CHANNELS} -f s16le pipe:1".split()
)


def pipe_through_command(content: Column, command: Sequence[str]) -> Column:
    """Pipe each ``content`` value through ``command``.

    Returns a struct with stdout in ``output`` or, on failure, the error message in ``problem``. Null input yields null.
    """
    if not shutil.which(command[0]):
        raise InputError(f"The program '{command[0]}' is not installed.")

    def run_command(data: bytes | None) -> tuple | None:
        if data is None:
            return None
        result = subprocess.run(command, input=data, capture_output=True)
        if result.returncode or not result.stdout:
            return (
                None,
                result.stderr.decode(errors="replace").strip()
                or f"exit status {result.returncode}, no audio",
            )
        return result.stdout, None

    return apply_elementwise(content, run_command, "output binary, problem string")


def decode_to_wav(files: DataFrame) -> DataFrame:
    """Decode the audio in the ``wav`` column to WAV. Readable WAV and undecodable data are left unchanged."""
    audio_to_decode = when(isnull("_layout"), col("wav"))
    decoded_wav = wav.pcm_to_wav(
        col("_pcm"), lit(_DECODED_RATE), lit(_DECODED_CHANNELS)
    )
    # Explode forces the layout into its own column; Spark cannot evaluate it inside a Python UDF's argument.
    with_layout = files.withColumn("_layout", explode(array(wav.layout("wav"))))
    with_pcm = with_layout.withColumn(
        "_pcm", pipe_through_command(audio_to_decode, PCM_COMMAND)["output"]
    )
    return with_pcm.withColumn("wav", coalesce(decoded_wav, "wav")).select(
        files.columns
    )

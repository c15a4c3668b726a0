"""Exceptions with actionable messages for operators."""

import contextlib
import re
from collections.abc import Iterator

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException


class InputError(Exception):
    """Raised when an input is missing, is unreadable or does not match its declared schema."""


@contextlib.contextmanager
def naming_unreadable_input() -> Iterator[None]:
    """Re-raise Spark's failure to read an input file as an ``InputError`` that names the file.

    Reads are lazy, so the failure only surfaces once a write runs.
    """
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        file_match = re.search(
            r"\[FAILED_READ_FILE[^\]]*\] Encountered error while reading file (\S+)\. ",
            str(error),
        )
        if not file_match:
            raise
        causes = re.findall(r"Caused by: [\w.$]+: (.*)", str(error)) or [
            "no reason is given"
        ]
        raise InputError(
            f"The file '{file_match[1]}' is unreadable: {causes[-1]}"
        ) from error

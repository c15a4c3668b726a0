"""Serialize nested named tuples of arrays and scalars as Arrow IPC files for zero-copy, memory-mapped reads."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs

from trackyard.sources.folders import resolve_filesystem, write_file_atomically


def save_structure(structure: tuple, directory: str, file_name: str) -> None:
    """Write the structure to an Arrow file. The write is atomic, so task retries are safe."""
    arrays = [
        pa.LargeListArray.from_arrays([0, len(array)], array)
        for array in _flatten_structure(structure)
    ]
    batch = pa.record_batch(arrays, [str(index) for index in range(len(arrays))])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write_batch(batch)
    filesystem, base_path = resolve_filesystem(directory)
    filesystem.create_dir(base_path)
    write_file_atomically(filesystem, base_path, file_name, [sink.getvalue()])


def mmap_structure[Structure](
    structure_type: type[Structure], location: str
) -> Structure:
    """Memory-map a saved structure. Falls back to a regular read on non-local filesystems such as object stores."""
    filesystem, path = resolve_filesystem(location)
    source = (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )
    return _rebuild_structure(
        structure_type,
        (
            column.values.to_numpy()
            for column in pa.ipc.open_file(source).get_batch(0).columns
        ),
    )


def _flatten_structure(structure: tuple) -> Iterator[np.ndarray]:
    for field in structure:
        yield from (
            _flatten_structure(field)
            if isinstance(field, tuple)
            else [np.atleast_1d(field)]
        )


def _rebuild_structure(target_type: type, arrays: Iterator[np.ndarray]):
    if target_type is np.ndarray:
        return next(arrays)
    if target_type in (int, float):
        return target_type(next(arrays)[0])
    return target_type(
        *(
            _rebuild_structure(field_type, arrays)
            for field_type in target_type.__annotations__.values()
        )
    )

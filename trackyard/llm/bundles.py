"""Shuffle integer records in compressed bundles, so each costs a few bytes instead of a full Spark row."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from trackyard.llm.arrays import find_runs

# Bundles with the same address are processed in order of origin.
MESSAGE_SCHEMA = "address bigint, origin bigint, bundle binary"
_VALUES_PER_CHUNK = 1 << 21

# The destination address of each row, and the column arrays.
AddressedRows = tuple[np.ndarray, Sequence[np.ndarray]]
MessageHandler = Callable[[int, list[np.ndarray]], Sequence[AddressedRows]]


class BundleCodec:
    """Compresses columns by byte plane, using delta encoding if sorted and frame-of-reference encoding otherwise."""

    def __init__(self):
        self.compressor = zstandard.ZstdCompressor(level=1)
        self.decompressor = zstandard.ZstdDecompressor()

    def pack(self, *columns: np.ndarray) -> bytes:
        header, planes = [], []
        for column in columns:
            min_value = column.min() if len(column) else 0
            is_sorted = (column[:-1] <= column[1:]).all()
            residuals = (column - min_value).astype("<u8")
            if is_sorted:
                residuals[1:] = residuals[1:] - residuals[:-1]
            byte_width = (int(residuals.max(initial=0)).bit_length() + 7) // 8
            header.append((len(column), min_value, is_sorted, byte_width))
            planes.extend(
                np.ascontiguousarray(
                    residuals.view(np.uint8).reshape(-1, 8).T[:byte_width]
                )
            )
        stream, chunks = self.compressor.compressobj(), []
        # Flush after each byte plane so that it gets its own entropy coding table.
        for plane in (
            bytes([len(columns)]) + np.array(header, "<i8").tobytes(),
            *planes,
        ):
            chunks += stream.compress(plane), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
        return b"".join([*chunks, stream.flush()])

    def unpack(self, bundle: bytes) -> list[np.ndarray]:
        content = self.decompressor.decompressobj().decompress(bundle)
        header = np.frombuffer(content, "<i8", 4 * content[0], 1)
        columns, offset = [], 1 + header.nbytes
        for length, min_value, is_sorted, byte_width in header.reshape(-1, 4).tolist():
            planes = np.zeros((length, 8), np.uint8)
            for byte_index in range(byte_width):
                planes[:, byte_index] = np.frombuffer(
                    content, np.uint8, length, offset + byte_index * length
                )
            residuals = planes.view("<i8").ravel()
            columns.append((residuals.cumsum() if is_sorted else residuals) + min_value)
            offset += byte_width * length
        return columns

    def deal(self, origin: int, tables: Sequence[AddressedRows]) -> pa.RecordBatch:
        """Partition the rows of all tables into one message per address, preserving their order."""
        sorted_tables = []
        for addresses, columns in tables:
            order = np.argsort(
                addresses.astype(np.min_scalar_type(addresses.max(initial=0))),
                kind="stable",
            )
            sorted_tables.append(
                (addresses[order], [column[order] for column in columns])
            )
        unique_addresses = np.unique(
            np.concatenate(
                [addresses[find_runs(addresses)[0]] for addresses, _ in sorted_tables]
            )
        )
        column_splits = [
            np.split(column, keys.searchsorted(unique_addresses))[1:]
            for keys, columns in sorted_tables
            for column in columns
        ]
        return build_message_batch(
            unique_addresses,
            origin,
            [self.pack(*bundle_columns) for bundle_columns in zip(*column_splits)],
        )

    def helpings(
        self, messages: Iterator[tuple]
    ) -> Iterator[tuple[int, list[np.ndarray]]]:
        """Unpack messages in chunks to bound memory, yielding each chunk's first origin and concatenated columns."""
        for first_message in messages:
            unpacked, value_count = [], 0
            for _, _, bundle in itertools.chain([first_message], messages):
                unpacked.append(self.unpack(bundle))
                value_count += sum(map(len, unpacked[-1]))
                if value_count >= _VALUES_PER_CHUNK:
                    break
            yield first_message[1], list(map(np.concatenate, zip(*unpacked)))


def build_message_batch(
    addresses: Sequence[int], origin: int, bundles: list[bytes]
) -> pa.RecordBatch:
    columns = [
        np.array(addresses, np.int64),
        np.full(len(bundles), origin),
        pa.array(bundles, pa.binary()),
    ]
    return pa.record_batch(columns, ["address", "origin", "bundle"])


def group_by_address(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[tuple]]]:
    """Group messages by address. The batches must already be sorted by address."""
    rows = (
        tuple(value.as_py() for value in row)
        for batch in batches
        for row in zip(*batch.columns)
    )
    return itertools.groupby(rows, itemgetter(0))


def shuffle_and_process_messages(
    messages_df: DataFrame, handler_factory: Callable[[], MessageHandler]
) -> DataFrame:
    """Shuffle messages by address and apply a handler to each chunk to produce the next round of messages.

    Each task calls ``handler_factory`` to create its handler. Handlers never need all messages for an address, so Spark
    can split a skewed address across tasks. Messages with a negative address pass through unchanged.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        codec, handler = BundleCodec(), handler_factory()
        for address, messages in group_by_address(batches):
            if address < 0:
                yield from (
                    build_message_batch([address], origin, [bundle])
                    for _, origin, bundle in messages
                )
            else:
                yield from (
                    codec.deal(origin, handler(address, columns))
                    for origin, columns in codec.helpings(messages)
                )

    return (
        messages_df.hint("rebalance", "address")
        .sortWithinPartitions("address", "origin")
        .mapInArrow(process_partition, MESSAGE_SCHEMA)
    )

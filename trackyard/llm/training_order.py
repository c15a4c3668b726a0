"""Write token shards in training order, so that a sequential read yields a keyed global shuffle of the corpus.

Documents are ordered by id, terminated with a separator token, concatenated and split into fixed-length sequences.
A Feistel permutation maps each sequence to a slot, which avoids building or sorting a permutation table. Each shard
stores a range of slots at a fixed stride, so a trainer can resume from any slot with a single seek.

Tokens are staged once and shuffled once, compressed in both cases. The ordering step uses only the token counts.
"""

from __future__ import annotations

import functools
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from trackyard.algorithms.ordering import with_running_total
from trackyard.llm.arrays import (
    as_lists,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    find_runs,
    splitmix64_hash,
)
from trackyard.llm.batches import add_columns, slice_batches
from trackyard.llm.tokens import Encoder, Tokenizer
from trackyard.session import cpu_bound_partition_count
from trackyard.sources import locations
from trackyard.sources.folders import resolve_filesystem, write_file_atomically
from trackyard.sources.scratch import materialize, scoped_path

_ROUNDS = 8
_STAGED_TEXT_BYTES = 16 << 20
_MANIFEST = "manifest.json"
_STAGED_SCHEMA = "file string, position bigint, n_tokens bigint, checksum bigint"
_BUNDLE_SCHEMA = "shard int, places array<bigint>, lengths array<bigint>, doc_ids array<bigint>, tokens binary"
_INDEX_SCHEMA = (
    "slot bigint, sequence_no bigint, shard int, byte_offset bigint, n_tokens bigint, crc32 bigint, "
    "doc_ids array<bigint>"
)


@dataclass(frozen=True)
class Layout:
    """Metadata needed to read the shards. Written as the folder's manifest after all shards are complete."""

    key: str
    tokens: int
    sequence_tokens: int
    shard_sequences: int
    token_type: str
    separator: int

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_tokens)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        return self.sequence_tokens * np.dtype(self.token_type).itemsize


def feistel(
    indices: np.ndarray, count: int, key: str, inverse: bool = False
) -> np.ndarray:
    """Apply a keyed permutation of ``[0, count)`` to ``indices``.

    The network's domain is the next even power of two. Out-of-range outputs are permuted again until they fall
    below ``count`` (cycle walking; Black and Rogaway, 2002).
    """
    half_bits = max(1, ((count - 1).bit_length() + 1) // 2)
    mask = (1 << half_bits) - 1
    round_keys = np.frombuffer(
        hashlib.shake_256(key.encode()).digest(8 * _ROUNDS), "<u8"
    )
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = permuted[pending] >> half_bits
        right = permuted[pending] & mask
        for round_key in round_keys[::-1] if inverse else round_keys:
            left, right = right, left ^ (splitmix64_hash(right + round_key) & mask)
        permuted[pending] = right << half_bits | left
        pending = pending[permuted[pending] >= count]
    return permuted.astype(np.int64)


def write_training_order(
    docs: DataFrame,
    tokenizer: Tokenizer,
    folder: str,
    key: str = "epoch-0",
    sequence_tokens: int = 2048,
    shard_sequences: int = 8192,
    separator: str = "<|endoftext|>",
) -> DataFrame:
    """Write the shards, manifest and index to a new ``folder`` and return the index, with one row per sequence.

    The index contains ``slot``, ``sequence_no``, ``shard``, ``byte_offset``, the ``crc32`` of the stored bytes, the
    ordered ``doc_ids`` and ``n_tokens``, which excludes the separators padding the last sequence. The output depends
    only on the documents and these arguments, not on the input partitioning.

    Null or empty text produces a single separator, and long text spans multiple sequences. Null ids sort first,
    ties on id are broken by token checksum, and duplicate rows are preserved. Empty input produces a manifest with
    no shards. Extra columns are ignored.
    """
    spark = docs.sparkSession
    vocabulary = tokenizer.vocabulary()
    folder, staging = (
        locations.require_new_folder(spark, path)
        for path in (folder, scoped_path(spark, "tokens"))
    )
    token_type = "<u2" if len(vocabulary.spellings) <= 1 << 16 else "<u4"
    separator_id = vocabulary.specials[separator.encode()]

    def make_staging_fn():
        return functools.partial(
            _stage_tokens, tokenizer.open(), staging, token_type, separator_id
        )

    staged = materialize(
        add_columns(
            docs,
            ["text"],
            make_staging_fn,
            _STAGED_SCHEMA,
            ["doc_id"],
            _STAGED_TEXT_BYTES,
        )
    )
    total_tokens = staged.agg(F.sum("n_tokens")).first()[0] or 0
    layout = Layout(
        key, total_tokens, sequence_tokens, shard_sequences, token_type, separator_id
    )

    num_partitions = cpu_bound_partition_count(spark)
    with_offsets = with_running_total(
        staged, [], ["doc_id", "checksum", "file", "position"], col("n_tokens")
    )
    by_file = (
        with_offsets.withColumn("doc_id", col("doc_id").cast("bigint"))
        .repartition(num_partitions, "file")
        .groupBy("file")
    )
    bundles = by_file.applyInArrow(
        lambda table: _bundle_by_shard(layout, staging, table), _BUNDLE_SCHEMA
    )
    by_shard = bundles.repartitionById(
        max(1, min(layout.shards, 4 * num_partitions)), "shard"
    ).groupBy("shard")
    index_path = locations.child(folder, "index")
    by_shard.applyInArrow(
        lambda table: _write_shard(layout, folder, table), _INDEX_SCHEMA
    ).write.parquet(index_path)

    _write(folder, _MANIFEST, json.dumps(asdict(layout), indent=2).encode())
    return spark.read.schema(_INDEX_SCHEMA).parquet(index_path)


def read_layout(folder: str) -> Layout:
    """Read the manifest of a completed output folder. ``folder`` must include its URI scheme."""
    return Layout(**json.loads(_read(folder, _MANIFEST)))


def read_sequences(folder: str, from_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``from_slot``. Meant for data loaders; needs no Spark session."""
    layout = read_layout(folder)
    filesystem, base_path = resolve_filesystem(folder)
    first_shard, slot_offset = divmod(
        min(from_slot, layout.sequences), layout.shard_sequences
    )
    for shard in range(first_shard, layout.shards):
        with filesystem.open_input_file(f"{base_path}/{_shard_name(shard)}") as source:
            source.seek(slot_offset * layout.stride if shard == first_shard else 0)
            while sequence := source.read(layout.stride):
                yield np.frombuffer(sequence, layout.token_type)


def _stage_tokens(
    encoder: Encoder, staging: str, token_type: str, separator: int, texts: pa.Array
) -> list:
    """Tokenize ``texts`` into a staging file. Each attempt uses a unique file name, so retries never overwrite data."""
    documents = []
    for batch in slice_batches([pa.record_batch({"text": texts})]):
        token_ids = encoder.encode(batch["text"])
        ends = token_ids.offsets.to_numpy()[1:]
        with_separators = np.insert(
            token_ids.values.to_numpy().astype(token_type), ends, separator
        )
        documents += np.split(with_separators, ends[:-1] + np.arange(1, len(ends)))
    name = uuid.uuid4().hex
    lengths = np.array([len(tokens) for tokens in documents])
    _write(staging, name, _compress_tokens(documents))
    return [
        [name] * len(texts),
        lengths_to_offsets(lengths)[:-1],
        lengths,
        [zlib.crc32(tokens) for tokens in documents],
    ]


def _bundle_by_shard(layout: Layout, staging: str, docs: pa.Table) -> pa.Table:
    """Split one staged file's documents at sequence boundaries and group the chunks by target shard."""
    tokens = np.frombuffer(
        zstandard.decompress(_read(staging, docs["file"][0].as_py())), layout.token_type
    )
    seq_len = layout.sequence_tokens
    ends = docs["running_total"].to_numpy()
    starts = ends - docs["n_tokens"].to_numpy()
    chunk_counts = (ends - 1) // seq_len - starts // seq_len + 1
    doc_indices = lengths_to_row_indices(chunk_counts)
    sequence_indices = concat_ranges(starts // seq_len, chunk_counts)

    chunk_starts = np.maximum(starts[doc_indices], sequence_indices * seq_len)
    lengths = (
        np.minimum(ends[doc_indices], (sequence_indices + 1) * seq_len) - chunk_starts
    )
    source_offsets = chunk_starts + (docs["position"].to_numpy() - starts)[doc_indices]
    target_offsets = (
        feistel(sequence_indices, layout.sequences, layout.key) * seq_len
        + chunk_starts % seq_len
    )
    shards, shard_offsets = np.divmod(target_offsets, layout.shard_sequences * seq_len)

    order = np.argsort(target_offsets)
    run_starts, run_lengths = find_runs(shards[order])
    compressed = [
        _compress_tokens(
            tokens[source_offsets[i] : source_offsets[i] + lengths[i]]
            for i in chunk_indices
        )
        for chunk_indices in np.split(order, run_starts[1:])
    ]
    return pa.table(
        {
            "shard": shards[order[run_starts]].astype(np.int32),
            "places": as_lists(run_lengths, shard_offsets[order]),
            "lengths": as_lists(run_lengths, lengths[order]),
            "doc_ids": as_lists(
                run_lengths, docs["doc_id"].take(doc_indices[order]).combine_chunks()
            ),
            "tokens": compressed,
        }
    )


def _write_shard(layout: Layout, folder: str, bundles: pa.Table) -> pa.Table:
    """Assemble one shard from its chunks, write the file and return the index rows for its sequences."""
    shard = bundles["shard"][0].as_py()
    seq_len = layout.sequence_tokens
    slots = np.arange(
        shard * layout.shard_sequences,
        min((shard + 1) * layout.shard_sequences, layout.sequences),
    )
    content = np.full(len(slots) * seq_len, layout.separator, layout.token_type)
    for offsets, lengths, compressed in zip(
        bundles["places"], bundles["lengths"], bundles["tokens"]
    ):
        tokens = np.frombuffer(
            zstandard.decompress(compressed.as_buffer()), layout.token_type
        )
        for offset, chunk in zip(
            offsets.as_py(), np.split(tokens, np.cumsum(lengths.as_py()))
        ):
            content[offset : offset + len(chunk)] = chunk
    _write(folder, _shard_name(shard), content)

    offsets, lengths, doc_ids = (
        bundles[name].combine_chunks().flatten()
        for name in ("places", "lengths", "doc_ids")
    )
    row_indices = offsets.to_numpy() // seq_len
    return pa.table(
        {
            "slot": slots,
            "sequence_no": feistel(slots, layout.sequences, layout.key, inverse=True),
            "shard": np.full(len(slots), shard, np.int32),
            "byte_offset": np.arange(len(slots)) * layout.stride,
            "n_tokens": np.bincount(row_indices, lengths.to_numpy()).astype(np.int64),
            "crc32": [
                zlib.crc32(sequence) for sequence in content.reshape(-1, seq_len)
            ],
            "doc_ids": as_lists(
                np.bincount(row_indices), doc_ids.take(np.argsort(offsets.to_numpy()))
            ),
        }
    )


def _compress_tokens(chunks: Iterable[np.ndarray]) -> bytes:
    """Compress with zstd, using a ``min_match`` below the default because two-token repeats are worth matching."""
    parameters = zstandard.ZstdCompressionParameters.from_level(3, min_match=4)
    return zstandard.ZstdCompressor(compression_params=parameters).compress(
        b"".join(chunks)
    )


def _shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _write(folder: str, name: str, content: bytes | np.ndarray) -> None:
    filesystem, base_path = resolve_filesystem(folder)
    filesystem.create_dir(base_path)
    write_file_atomically(filesystem, base_path, name, [pa.py_buffer(content)])


def _read(folder: str, name: str) -> bytes:
    filesystem, base_path = resolve_filesystem(folder)
    with filesystem.open_input_file(f"{base_path}/{name}") as source:
        return source.read()

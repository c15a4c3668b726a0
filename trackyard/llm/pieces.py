"""Batch tokenisation using a SentencePiece model with byte fallback."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa

from trackyard.errors import InputError
from trackyard.llm.arrays import as_binary, get_bytes_and_offsets, lengths_to_offsets
from trackyard.llm.byte_pairs import gather_ids

# SentencePiece's whitespace marker, and a probe string that any normalisation or trimming would change.
_SPACE_MARK = "\u2581"
_NORMALISATION_PROBE = "  A\tb \ufb01 e\u0301\n\U000e0041 "
# The protobuf message normalizer_spec { add_dummy_prefix: false }. Appended to a model, it overrides that setting.
_NO_LEADING_SPACE = b"\x1a\x02\x18\x00"


class PieceEncoder:
    """Produces the model's token ids without a dummy prefix space, encoding each distinct segment only once.

    Texts are split between any two bytes that are never adjacent in a vocabulary piece, since no merge can cross
    such a boundary.
    """

    def __init__(self, model: bytes):
        # Import lazily so that the other operators do not require sentencepiece.
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model + _NO_LEADING_SPACE)
        self.spellings = pa.array(
            map(self._spelling, range(self.processor.get_piece_size())), pa.binary()
        )
        if (
            b"".join(map(self._spelling, self.processor.encode(_NORMALISATION_PROBE)))
            != _NORMALISATION_PROBE.encode()
        ):
            raise InputError(
                "The SentencePiece model changes its text or lacks byte fallback, so it has no offsets."
            )

        content, offsets = get_bytes_and_offsets(self.spellings)
        inner_positions = np.setdiff1d(np.arange(len(content)), offsets)
        self.separable = np.ones((256, 256), bool)
        self.separable[content[inner_positions - 1], content[inner_positions]] = False
        self.separable[:, 0x80:0xC0] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        content, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = self.separable.take(
            content[:-1].astype(np.uint16) << 8 | content[1:]
        )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        segments = as_binary(bounds, content).dictionary_encode()
        encoded = self.processor.encode(
            segments.dictionary.to_numpy(zero_copy_only=False).tolist(), num_threads=1
        )
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.fromiter(
            itertools.chain.from_iterable(encoded), np.int32, counts.sum()
        )
        indices = segments.indices.to_numpy()
        return gather_ids(
            ids,
            lengths_to_offsets(counts)[indices],
            counts[indices],
            np.searchsorted(bounds, offsets),
        )

    def _spelling(self, token: int) -> bytes:
        piece = self.processor.id_to_piece(token)
        return (
            bytes.fromhex(piece[3:5])
            if self.processor.is_byte(token)
            else piece.replace(_SPACE_MARK, " ").encode()
        )

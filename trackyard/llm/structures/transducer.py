"""A minimal acyclic transducer (Mihov and Maurel, 2001) that maps words to their token ids."""

import itertools
import os
from collections.abc import Iterable
from typing import NamedTuple, Self

import numpy as np

from trackyard.llm.arrays import lengths_to_offsets, concat_ranges
from trackyard.llm.structures.bits import BitVector

_END_OF_WORD = 256
_LABELS = 257


class Transducer(NamedTuple):
    """A finite-state transducer. Bit ``state * 257 + label`` of ``arcs`` marks an arc, and its rank is the arc index.

    Each token id is emitted on the earliest arc where all words using that arc agree on it. Equivalent states are
    then merged, so words share suffixes as well as prefixes. State 0 is the only final state.
    """

    arcs: BitVector
    targets: np.ndarray
    output_offsets: np.ndarray
    outputs: np.ndarray
    start: int

    @classmethod
    def compile(cls, entries: Iterable[tuple[bytes, tuple[int, ...]]]) -> Self:
        """Build a transducer from (word, token ids) pairs. Words must be distinct and at most a few hundred bytes."""
        states: dict[tuple, int] = {(): 0}

        def build_state(
            state_entries: list[tuple[bytes, tuple[int, ...]]],
            depth: int,
            num_emitted: int,
        ) -> int:
            arcs = []
            for label, group in itertools.groupby(
                state_entries, lambda entry: entry[0][depth : depth + 1]
            ):
                group = list(group)
                common_prefix = (
                    group[0][1]
                    if len(group) == 1
                    else os.path.commonprefix([ids for _, ids in group])
                )
                target = (
                    build_state(group, depth + 1, len(common_prefix)) if label else 0
                )
                arcs.append(
                    (
                        label[0] if label else _END_OF_WORD,
                        target,
                        common_prefix[num_emitted:],
                    )
                )
            return states.setdefault(tuple(sorted(arcs)), len(states))

        start_state = build_state(sorted(entries), 0, 0)
        has_arc = np.zeros(len(states) * _LABELS, bool)
        has_arc[
            [
                state * _LABELS + label
                for arcs, state in states.items()
                for label, _, _ in arcs
            ]
        ] = True
        arcs = list(itertools.chain.from_iterable(states))
        return cls(
            BitVector.of(has_arc),
            np.array([target for _, target, _ in arcs], np.int32),
            lengths_to_offsets([len(ids) for _, _, ids in arcs]).astype(np.int32),
            np.array([token for _, _, ids in arcs for token in ids], np.int32),
            start_state,
        )

    def translate(
        self, word_bytes: np.ndarray, offsets: np.ndarray, out_ids: np.ndarray
    ) -> np.ndarray:
        """Look up all words in one vectorized traversal and return their token counts, with 0 for unknown words.

        Each word's ids are written to ``out_ids`` starting at its byte offset. A word never has more ids than bytes.
        """
        counts = np.zeros(len(offsets) - 1, np.int64)
        labels = np.insert(word_bytes.astype(np.int16), offsets[1:], _END_OF_WORD)
        active_words = np.arange(len(counts))
        read_pos = offsets[:-1] + active_words
        write_pos = offsets[:-1]
        states = np.repeat(self.start, len(counts))
        while len(active_words):
            keys = states * _LABELS + labels.take(read_pos, mode="clip")
            matched = np.flatnonzero(self.arcs.get(keys))
            active_words = active_words[matched]
            read_pos = read_pos[matched] + 1
            write_pos = write_pos[matched]
            arcs = self.arcs.rank(keys[matched])
            starts = self.output_offsets[arcs]
            lengths = self.output_offsets[arcs + 1] - starts
            # An unknown word may share a prefix with a longer word, whose ids would overflow its output slice.
            writable = np.flatnonzero(
                (lengths > 0) & (write_pos + lengths <= offsets[active_words + 1])
            )
            out_ids[concat_ranges(write_pos[writable], lengths[writable])] = (
                self.outputs[concat_ranges(starts[writable], lengths[writable])]
            )
            write_pos = write_pos + lengths
            states = self.targets[arcs].astype(np.int64)
            accepted = np.flatnonzero(states == 0)
            counts[active_words[accepted]] = (
                write_pos[accepted] - offsets[active_words[accepted]]
            )
        return counts

"""Smoothing and Elias-Fano trie storage for one shard of a trigram model.

A trigram consists of a preceding word, a context word and a successor. Everything needed to predict the successor is
keyed by the context word, so a shard of context words can serve lookups independently.

Very frequent contexts are split into partitions by successor. Counts are aggregated across partitions before any
probability is computed, so the model does not depend on the split. However, a partition with no trigram for a history
lacks that history's back-off weight. The weight is therefore applied in advance to the previous token, whose shard
stores the history as a bigram; a partition that does find the trigram subtracts it again. All values are quantised to
the same fixed grid, so the two cancel exactly.

A token is a 64-bit integer: a small id for a frequent word, or the word's hash otherwise. Words without an id are
called *rare*. Each shard assigns local labels to its rare words, so every word has its own bigrams and trigrams.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np

from trackyard.llm.arrays import lengths_to_row_indices, find_runs, splitmix64_hash
from trackyard.llm.structures.elias_fano import MISSING, QuantisedLogProbs, TrieLevel

END, RARE, FIRST_WORD = range(3)
# The successors of a split context are partitioned by slot: the low bits of their hash.
SLOTS = 1 << 16


class Smoothing(NamedTuple):
    """Interpolated absolute discounting. Each strength is a pseudo-count distributed by the lower-order model.

    Log10 values are rounded to integers at a resolution of ``steps`` per unit. A token's score sums at most three.
    """

    bigram_discount: float = 0.9
    bigram_strength: float = 30.0
    trigram_discount: float = 0.8
    trigram_strength: float = 0.5
    steps: int = 128

    def quantised(self, probabilities: np.ndarray) -> np.ndarray:
        return np.rint(np.log10(probabilities) * self.steps).astype(np.int64)

    def bigram_back_off(self, fan_out: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the back-off weight for contexts with ``counts`` occurrences and ``fan_out`` distinct successors."""
        return (self.bigram_strength + self.bigram_discount * fan_out) / (
            counts + self.bigram_strength
        )

    def trigram_back_off(self, fan_out: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return (self.trigram_strength + self.trigram_discount * fan_out) / (
            counts + self.trigram_strength
        )


class Unigrams(NamedTuple):
    """The vocabulary of tokens with an id, in descending count order, and the training corpus totals.

    ``END`` marks both the start and the end of a text. ``RARE`` is a placeholder for words without an id and has a
    count of 0. ``fan_outs`` holds the number of distinct successors of each split context, indexed by id.
    Partitions and shards are assigned by hash alone, so the model does not depend on which words have an id.
    """

    hashes: np.ndarray
    counts: np.ndarray
    distinct: int
    distinct_rare: int
    shards: int
    part_tokens: int
    tokens: int
    fan_outs: np.ndarray

    def smoothed(self, counts: np.ndarray) -> np.ndarray:
        """Return probabilities with additive smoothing: 0.5 is added to each count and to one unknown token."""
        return (counts + 0.5) / (self.tokens + 0.5 * (self.distinct + 1))

    def is_rare(self, tokens: np.ndarray) -> np.ndarray:
        return (tokens < 0) | (tokens >= len(self.counts))

    def ids(self, tokens: np.ndarray) -> np.ndarray:
        return np.where(self.is_rare(tokens), RARE, tokens)

    def parts(self, contexts: np.ndarray) -> np.ndarray:
        return self.counts[self.ids(contexts)] // self.part_tokens + 1

    def is_split(self, contexts: np.ndarray) -> np.ndarray:
        return self.counts[self.ids(contexts)] >= self.part_tokens

    def part_of(self, contexts: np.ndarray, successors: np.ndarray) -> np.ndarray:
        """Return the partition of each context that holds the given successor."""
        return (self._hashes_of(successors) & SLOTS - 1) % self.parts(contexts)

    def shards_of(self, contexts: np.ndarray, successors: np.ndarray) -> np.ndarray:
        keys = self._hashes_of(contexts) ^ self.part_of(contexts, successors)
        return ((splitmix64_hash(keys) >> 32) * self.shards >> 32).astype(np.int32)

    def trigram_keys(
        self, preceding: np.ndarray, contexts: np.ndarray, successors: np.ndarray
    ) -> np.ndarray:
        """Return keys that sort trigrams by their context ``ids``. The keys identify trigrams only within this call."""
        return row_keys(*map(self._ranks, (contexts, preceding, successors)))

    def _hashes_of(self, tokens: np.ndarray) -> np.ndarray:
        hash_by_id = np.concatenate([np.zeros(FIRST_WORD, np.int64), self.hashes])
        return np.where(
            self.is_rare(tokens), tokens, hash_by_id.take(tokens, mode="clip")
        )

    def _ranks(self, tokens: np.ndarray) -> np.ndarray:
        rare_idx = np.flatnonzero(self.is_rare(tokens))
        hashes, hash_idx = np.unique(tokens[rare_idx], return_inverse=True)
        ranks = tokens + (tokens > RARE) * len(hashes)
        ranks[rare_idx] = RARE + hash_idx
        return ranks


def row_keys(keys: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    """Pack non-negative columns into one order-preserving key per row. Keys that would overflow are dense-ranked."""
    for column in columns:
        bit_width = int(column.max(initial=0)).bit_length()
        if int(keys.max(initial=0)).bit_length() + bit_width > 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys << bit_width | column
    return keys


class Lexicon(NamedTuple):
    """A shard's rare words, sorted by hash, with training counts for those it stores as a context or successor."""

    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls,
        trigrams: Sequence[np.ndarray],
        rare_successors: Sequence[np.ndarray],
        unigrams: Unigrams,
    ) -> Self:
        *columns, counts = trigrams
        rare_tokens = np.sort(
            np.concatenate([tokens[unigrams.is_rare(tokens)] for tokens in columns])
        )
        hashes = rare_tokens[find_runs(rare_tokens)[0]]
        totals = np.zeros_like(hashes)
        is_rare_context = unigrams.is_rare(columns[1])
        # Rare contexts are never split, so all of their occurrences are in this shard.
        np.add.at(
            totals,
            hashes.searchsorted(columns[1][is_rare_context]),
            counts[is_rare_context],
        )
        totals[hashes.searchsorted(rare_successors[0])] = rare_successors[1]
        return cls(
            hashes, totals.astype(np.min_scalar_type(-1 - totals.max(initial=0)))
        )

    def labels(self, tokens: np.ndarray, unigrams: Unigrams) -> np.ndarray:
        """Label tokens by id, numbering the shard's rare words after the ids. Others get ``RARE``, used by no node."""
        labels = unigrams.ids(tokens)
        rare_idx = np.flatnonzero(unigrams.is_rare(tokens))
        if len(self.hashes):
            hash_idx = self.hashes.searchsorted(tokens[rare_idx], side="right") - 1
            labels[rare_idx] = np.where(
                self.hashes[hash_idx] == tokens[rare_idx],
                len(unigrams.counts) + hash_idx,
                RARE,
            )
        return labels

    def counts_by_label(self, unigrams: Unigrams) -> np.ndarray:
        return np.concatenate([unigrams.counts, self.counts])


def split_counts(
    trigrams: Sequence[np.ndarray], unigrams: Unigrams
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Compute a shard's partial counts for split contexts from its distinct trigrams, sorted by ``trigram_keys``.

    Returns (context, fan-out) columns for the contexts and (preceding word, context, fan-out, count) columns for their
    histories. Each successor belongs to exactly one partition, so the results can be summed across shards.
    """
    split_idx = np.flatnonzero(unigrams.is_split(trigrams[1]))
    preceding, contexts, successors, counts = (column[split_idx] for column in trigrams)
    starts = np.union1d(find_runs(contexts)[0], find_runs(preceding)[0])
    sizes = np.diff(starts, append=len(counts))
    histories = [
        preceding[starts],
        contexts[starts],
        sizes,
        np.add.reduceat(counts, starts),
    ]
    starts = find_runs(contexts)[0]
    fan_outs = [
        len(find_runs(np.sort(group))[0]) for group in np.split(successors, starts)[1:]
    ]
    return [contexts[starts], np.array(fan_outs, np.int64)], histories


class NgramTrie(NamedTuple):
    """Four trie levels of quantised log10 values, and the lexicon that labels their nodes.

    Each context stores its back-off weight and has two kinds of children: ``successors``, with their probabilities, and
    ``histories``, the preceding words with each pair's back-off weight. A history's children are its ``trigrams``,
    labelled by the successor's rank within the context, which is much smaller than its id. For each successor that is
    itself a split context, ``advances`` stores the back-off weight of that bigram as a history.
    """

    contexts: TrieLevel
    successors: TrieLevel
    histories: TrieLevel
    trigrams: TrieLevel
    advances: QuantisedLogProbs
    lexicon: Lexicon

    @classmethod
    def estimate(
        cls,
        trigrams: Sequence[np.ndarray],
        rare_successors: Sequence[np.ndarray],
        global_counts: Sequence[np.ndarray],
        unigrams: Unigrams,
        smoothing: Smoothing,
    ) -> Self:
        """Build the trie from distinct trigrams and their counts.

        ``rare_successors`` holds the hash and total count of each rare successor. ``global_counts`` holds the rows of
        ``split_counts``, summed across shards, for the histories that this shard stores as histories or as bigrams.
        """
        lexicon, (*columns, counts) = (
            Lexicon.of(trigrams, rare_successors, unigrams),
            trigrams,
        )
        preceding, contexts, words = (
            lexicon.labels(tokens, unigrams) for tokens in columns
        )
        word_counts = lexicon.counts_by_label(unigrams)
        # Only the rare words are out of order, and the stable sort is fast on nearly sorted input.
        order = np.argsort(row_keys(contexts, preceding, words), kind="stable")
        contexts = contexts[order]
        preceding = preceding[order]
        words = words[order]
        counts = counts[order]
        global_keys = lexicon.labels(global_counts[0], unigrams) + global_counts[
            1
        ] * len(word_counts)
        global_keys, global_rows = np.unique(global_keys, return_index=True)

        def get_global_counts(
            preceding_word: np.ndarray, context: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            rows = global_rows[
                global_keys.searchsorted(preceding_word + context * len(word_counts))
            ]
            return global_counts[2][rows], global_counts[3][rows]

        root_starts, root_sizes = find_runs(contexts)
        roots = contexts[root_starts]
        root_idx = lengths_to_row_indices(root_sizes)
        bigrams, bigram_idx = np.unique(
            root_idx * len(word_counts) + words, return_inverse=True
        )
        (bigram_roots, bigram_words), bigram_counts = np.divmod(
            bigrams, len(word_counts)
        ), np.bincount(bigram_idx, counts)
        (bigram_starts, fan_out), totals, is_split = (
            find_runs(bigram_roots),
            word_counts[roots],
            unigrams.is_split(roots),
        )
        fan_out[is_split] = unigrams.fan_outs[roots[is_split]]
        back_off = smoothing.bigram_back_off(fan_out, totals)
        bigram_probs = (bigram_counts - smoothing.bigram_discount) / (
            totals + smoothing.bigram_strength
        )[bigram_roots]
        bigram_probs += back_off[bigram_roots] * unigrams.smoothed(
            word_counts[bigram_words]
        )

        starts, fan_out = find_runs(row_keys(root_idx, preceding))
        history_idx = lengths_to_row_indices(fan_out)
        totals = np.add.reduceat(counts, starts)
        is_split = is_split[root_idx[starts]]
        fan_out[is_split], totals[is_split] = get_global_counts(
            preceding[starts[is_split]], contexts[starts[is_split]]
        )
        history_back_off = smoothing.trigram_back_off(fan_out, totals)
        trigram_probs = (counts - smoothing.trigram_discount) / (
            totals + smoothing.trigram_strength
        )[history_idx]
        trigram_probs += history_back_off[history_idx] * bigram_probs[bigram_idx]

        advances = np.ones(len(bigrams))
        is_split = unigrams.is_split(bigram_words) & (bigram_words != END)
        advances[is_split] = smoothing.trigram_back_off(
            *get_global_counts(roots[bigram_roots[is_split]], bigram_words[is_split])
        )
        return cls(
            TrieLevel.of(np.zeros_like(roots), roots, smoothing.quantised(back_off), 1),
            TrieLevel.of(
                bigram_roots,
                bigram_words,
                smoothing.quantised(bigram_probs),
                len(roots),
            ),
            TrieLevel.of(
                root_idx[starts],
                preceding[starts],
                smoothing.quantised(history_back_off),
                len(roots),
            ),
            TrieLevel.of(
                history_idx,
                bigram_idx - bigram_starts[root_idx],
                smoothing.quantised(trigram_probs),
                len(starts),
            ),
            QuantisedLogProbs.of(smoothing.quantised(advances)),
            lexicon,
        )

    def gains(
        self, trigrams: Sequence[np.ndarray], unigrams: Unigrams, smoothing: Smoothing
    ) -> np.ndarray:
        """Return each trigram's quantised log10 gain over the unigram score, using the longest matching n-gram."""
        preceding, contexts, words = (
            self.lexicon.labels(tokens, unigrams) for tokens in trigrams
        )
        roots, _ = self.contexts.children(np.zeros_like(words), contexts)
        bigram_nodes, ranks = self.successors.children(roots, words)
        history_nodes, _ = self.histories.children(roots, preceding)
        trigram_nodes, _ = self.trigrams.children(history_nodes, ranks)

        unigram_scores = smoothing.quantised(
            unigrams.smoothed(self.lexicon.counts_by_label(unigrams)[words])
        )
        back_off = _values_or_default(self.contexts.values, roots)
        history_back_off = _values_or_default(self.histories.values, history_nodes)
        correction = _values_or_default(self.advances, bigram_nodes)
        split_idx = np.flatnonzero(unigrams.is_split(contexts))
        global_counts = (
            unigrams.fan_outs[contexts[split_idx]],
            unigrams.counts[contexts[split_idx]],
        )
        back_off[split_idx] = smoothing.quantised(
            smoothing.bigram_back_off(*global_counts)
        )
        # The first token of a text has no previous token to apply its back-off weight in advance, so apply it here.
        start_back_off = smoothing.quantised(
            smoothing.trigram_back_off(unigrams.fan_outs[END], unigrams.counts[END])
        )
        correction[split_idx] += (
            contexts[split_idx] == END
        ) * start_back_off - history_back_off[split_idx]

        bigram_scores = _values_or_default(
            self.successors.values, bigram_nodes, back_off + unigram_scores
        )
        return (
            _values_or_default(
                self.trigrams.values, trigram_nodes, history_back_off + bigram_scores
            )
            + correction
            - unigram_scores
        )

    def counts_of(self, contexts: np.ndarray, unigrams: Unigrams) -> np.ndarray:
        """Return the training count of each context assigned to this shard, or 0 for an unknown word."""
        return self.lexicon.counts_by_label(unigrams)[
            self.lexicon.labels(contexts, unigrams)
        ]


def _values_or_default(
    values: QuantisedLogProbs, nodes: np.ndarray, default: np.ndarray | int = 0
) -> np.ndarray:
    found_idx = np.flatnonzero(nodes != MISSING)
    result = np.full(len(nodes), default)
    result[found_idx] = values.at(nodes[found_idx])
    return result

"""Extract the main text of web pages using a conditional random field (CRF) over each page's element tree.

Each node has a binary state: whether it contains main text. Each edge has a potential for each of the four parent-child
state pairs, linear in the child's features. Sum-product message passing up to the root and back down gives the exact
marginal of each text block, so context matters: a short line inside an article is kept, while a long comment inside
a thread is dropped.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from trackyard.llm.arrays import sigmoid
from trackyard.llm.batches import add_columns, slice_batches
from trackyard.llm.page_features import ZONES, node_features
from trackyard.llm.page_tree import PageTrees
from trackyard.llm.training import Adam, fit_in_one_task

_BYTES_PER_STEP = 256 << 10


@dataclass(frozen=True)
class CrfSettings:
    """CRF training settings. ``max_rows`` and ``max_bytes`` limit the size of the labelled sample."""

    max_rows: int = 2_000
    max_bytes: int = 16 << 20
    steps: int = 600
    rate: float = 0.1
    l2: float = 1e-5


def fit_page_model(
    labelled_df: DataFrame, settings: CrfSettings = CrfSettings()
) -> np.ndarray:
    """Fit CRF weights on (``html``, ``main_text``) rows, indexed by zone, feature, parent state and child state.

    ``main_text`` has one block per line. Rows with nulls are ignored, and duplicate rows count once. With no
    training rows, all weights are 0 and the model keeps every visible block.
    """
    pages_df = labelled_df.select("html", "main_text").dropna()
    sample_df = pages_df.orderBy(xxhash64("html", "main_text")).limit(settings.max_rows)
    return fit_in_one_task(
        sample_df, functools.partial(_fit, settings), settings.max_bytes
    )[0]


def extract_main_text(
    pages_df: DataFrame, weights: np.ndarray, keep_columns: Sequence[str] | None = None
) -> DataFrame:
    """Add a ``text`` column with every block of the full ``html`` whose marginal is at least 0.5, one per line.

    Character references are decoded and whitespace is collapsed. Pages that are null, empty or have no main text yield
    an empty string, and malformed HTML is parsed on a best-effort basis. Duplicate rows are preserved, an empty input
    gives an empty output, and any existing ``text`` column is replaced.
    """

    def extract_batch(html: pa.Array) -> list[list[str]]:
        return [main_texts(weights, html.to_pylist())]

    return add_columns(
        pages_df, ["html"], lambda: extract_batch, "text string", keep_columns
    )


def main_texts(weights: np.ndarray, pages: list[str | None]) -> list[str]:
    trees = PageTrees(pages)
    marginals = edge_marginals(
        trees, _compute_potentials(weights, *node_features(trees))
    )[:, :, 1].sum(axis=1)
    blocks_by_page: list[list[str]] = [[] for _ in pages]
    for node in np.flatnonzero((marginals >= 0.5) & (trees.lengths > 0)):
        blocks_by_page[trees.pages[node]].append(trees.texts[node])
    return ["\n".join(blocks) for blocks in blocks_by_page]


def edge_marginals(trees: PageTrees, potentials: np.ndarray) -> np.ndarray:
    """Return the joint probability of (parent state, node state) per node, given log potentials of the same shape.

    Roots are clamped to the main-text state. States are binary, so each message is a single log-odds value.
    """
    upward_messages = np.zeros(len(potentials))
    for level in trees.levels[:0:-1]:
        parent_scores = np.logaddexp(
            potentials[level, :, 0],
            potentials[level, :, 1] + upward_messages[level, None],
        )
        np.add.at(
            upward_messages,
            trees.parents[level],
            parent_scores[:, 1] - parent_scores[:, 0],
        )

    conditionals = sigmoid(
        potentials[:, :, 1] - potentials[:, :, 0] + upward_messages[:, None]
    )
    conditionals[trees.levels[0]] = 1
    p_node = np.ones(len(potentials))
    p_parent = np.ones(len(potentials))
    for level in trees.levels[1:]:
        p_parent[level] = p_node[trees.parents[level]]
        p_node[level] = conditionals[level, 0] + p_parent[level] * (
            conditionals[level, 1] - conditionals[level, 0]
        )
    return np.stack([1 - p_parent, p_parent], axis=1)[:, :, None] * np.stack(
        [1 - conditionals, conditionals], axis=2
    )


def _compute_potentials(
    weights: np.ndarray, zones: np.ndarray, features: np.ndarray
) -> np.ndarray:
    potentials = np.empty((len(zones), 2, 2))
    for zone in range(ZONES):
        potentials[zones == zone] = np.tensordot(
            features[zones == zone], weights[zone], 1
        )
    return potentials


def _observed_edges(trees: PageTrees, labels: list[str]) -> np.ndarray:
    """Return one-hot edge labels. Lines are matched in reverse because a headline often also appears earlier."""
    is_main = np.zeros(len(trees.parents), bool)
    for page, nodes in itertools.groupby(
        np.flatnonzero(trees.lengths), trees.pages.__getitem__
    ):
        nodes = list(nodes)
        node_texts = {trees.texts[node] for node in nodes}
        unmatched_lines = [
            line
            for line in (" ".join(line.split()) for line in labels[page].split("\n"))
            if line in node_texts
        ]
        for node in reversed(nodes):
            if unmatched_lines and trees.texts[node] == unmatched_lines[-1]:
                is_main[node] = bool(unmatched_lines.pop())
    is_root = trees.parents < 0
    states = (trees.subtree_sums(is_main) > 0) | is_root
    return np.eye(4)[2 * (states[trees.parents] | is_root) + states].reshape(-1, 2, 2)


def _fit(settings: CrfSettings, sample: pa.RecordBatch) -> list[np.ndarray]:
    weights = np.zeros((ZONES, node_features(PageTrees([None]))[1].shape[1], 2, 2))
    minibatches = []
    for chunk in slice_batches([sample], _BYTES_PER_STEP):
        trees = PageTrees(chunk["html"].to_pylist())
        minibatches.append(
            (
                trees,
                *node_features(trees),
                _observed_edges(trees, chunk["main_text"].to_pylist()),
            )
        )

    optimiser = Adam([weights])
    for step, (trees, zones, features, observed) in zip(
        range(settings.steps), itertools.cycle(minibatches)
    ):
        residuals = (
            edge_marginals(trees, _compute_potentials(weights, zones, features))
            - observed
        ) / len(zones)
        gradients = [
            np.tensordot(features[zones == zone].T, residuals[zones == zone], 1)
            for zone in range(ZONES)
        ]
        optimiser.descend(
            [np.stack(gradients) + settings.l2 * weights],
            settings.rate * (1 - step / settings.steps),
        )
    return [weights]

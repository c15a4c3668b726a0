"""Test manifest logs, root hashes and inclusion proofs against in-memory reference Merkle trees."""

import hashlib
import itertools
import random

import pytest
from pyspark.sql.functions import col, lit

from tests.comparison import assert_rows_equal, rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, create_docs_with_ids, prose
from trackyard.errors import InputError
from trackyard.llm.manifest import (
    ManifestSettings,
    find_missing_leaves,
    load_manifest,
    verify_rows,
    write_manifest,
)
from trackyard.llm.structures.postorder import TreeShape, append_nodes

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"
LANGUAGES = ["en"] * 12 + ["de", "de", None, "", "Z", "\uffee", "\U0001f600"]
ROWS = [
    *(
        (n * 7 - 50, "web", random.Random(n).choice(LANGUAGES), n, prose(n, 5))
        for n in range(150)
    ),
    *(
        (2**40 + n, None, f"lone{n}", None, text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ),
]
TIED_ROWS = [
    *[(3, "web", "en", 4, "copy")] * 3,
    (3, "-", "de", 0, "-"),
    (None, "a", "en", 1, "b"),
    (None,) * 5,
]


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row: tuple) -> str:
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


class ReferenceMerkleTree:
    def __init__(self, leaves: list[str], arity: int):
        self.levels, self.arity = [leaves], arity
        while len(self.levels[-1]) > 1:
            self.levels.append(
                [
                    sha256_hex(*siblings)
                    for siblings in itertools.batched(self.levels[-1], arity)
                ]
            )
        self.root = self.levels[-1][0]

    def postorder(
        self, level: int | None = None, index: int = 0
    ) -> list[tuple[int, int]]:
        level = len(self.levels) - 1 if level is None else level
        children = range(len(self.levels[level - 1]) if level else 0)[
            index * self.arity : (index + 1) * self.arity
        ]
        return [
            *(node for child in children for node in self.postorder(level - 1, child)),
            (level, index),
        ]

    def log(self) -> list[tuple[int, str]]:
        return list(
            enumerate(self.levels[level][index] for level, index in self.postorder())
        )

    def proof(self, index: int) -> list[tuple[str, str]]:
        steps = []
        for nodes in self.levels[:-1]:
            first_sibling = index - index % self.arity
            steps.append(
                (
                    "".join(nodes[first_sibling:index]),
                    "".join(nodes[index + 1 : first_sibling + self.arity]),
                )
            )
            index //= self.arity
        return steps


def reference_manifest(
    rows: list[tuple], arity: int = 8
) -> tuple[dict, ReferenceMerkleTree, list[tuple]]:
    """Return the per-language trees, the top-level tree, and each row with its leaf hash, subtree root and proof."""
    languages = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, plain_leaf(row))
    )
    rows_by_lang = {
        lang: [row for row in sorted_rows if row[2] == lang] for lang in languages
    }
    trees = {
        lang: ReferenceMerkleTree(list(map(plain_leaf, rows_by_lang[lang])), arity)
        for lang in languages
    }
    top_tree = ReferenceMerkleTree([tree.root for tree in trees.values()], arity)
    row_proofs = [
        (
            row,
            plain_leaf(row),
            trees[lang].root,
            trees[lang].proof(index) + top_tree.proof(lang_index),
        )
        for lang_index, lang in enumerate(languages)
        for index, row in enumerate(rows_by_lang[lang])
    ]
    return trees, top_tree, row_proofs


@pytest.mark.parametrize("arity", [2, 3, 8])
def test_closed_form_positions_match_postorder_traversal(arity):
    for num_leaves in [*range(1, 70), 511, 512, 513]:
        tree = ReferenceMerkleTree(
            [sha256_hex(str(n)) for n in range(num_leaves)], arity
        )
        shape = TreeShape(num_leaves, arity)
        assert (
            list(append_nodes(shape, range(shape.height), 0, tree.levels[0]))
            == tree.log()
        )
        for position, (level, index) in enumerate(tree.postorder()):
            assert (
                shape.position(level, index)
                == position
                == shape.run_positions(level, index // arity)[index % arity]
            )


@pytest.mark.parametrize(("arity", "builder_levels"), [(8, 4), (3, 2)])
def test_builders_write_contiguous_log_with_valid_proof_for_every_row(
    spark, output, many_partitions, arity, builder_levels
):
    settings = ManifestSettings(arity=arity, builder_levels=builder_levels)
    conflicting_columns = {
        name: lit("mine")
        for name in ("tree", "digest", "key", "row", "index", "leaf", "odd.name")
    }
    docs = create_docs_with_ids(spark, ROWS + TIED_ROWS, SCHEMA).withColumns(
        conflicting_columns
    )
    trees, top_tree, row_proofs = reference_manifest(ROWS + TIED_ROWS, settings.arity)
    assert write_manifest(docs, output, settings).root == top_tree.root

    manifest = load_manifest(spark, output)
    names = {lang: "lang" if lang is None else f"lang={lang}" for lang in trees}
    assert_rows_equal(
        manifest.log(),
        [(names[lang], *node) for lang, tree in trees.items() for node in tree.log()],
    )
    assert_rows_equal(manifest.log("crown").drop("tree"), top_tree.log())
    expected = [
        (row[0], leaf, subroot, top_tree.root, proof, top_tree.root, True)
        for row, leaf, subroot, proof in row_proofs
    ]
    assert sorted(map(repr, expected)) == sorted(
        repr((*row[:4], list(map(tuple, row.proof)), *row[5:]))
        for row in verify_rows(docs, manifest).collect()
    )


def test_distinguishes_changed_added_and_missing_rows(spark, output):
    manifest = write_manifest(create_docs_with_ids(spark, ROWS[:8], SCHEMA), output)
    changed = [
        (*row[:col_index], None, *row[col_index + 1 :])
        for col_index, row in enumerate(ROWS[:4], 1)
    ]
    updated_docs = create_docs_with_ids(
        spark, [*changed, *ROWS[4:7], ROWS[6], ROWS[20]], SCHEMA
    )
    result = verify_rows(updated_docs, manifest)
    expected = [(row[0], row in ROWS, True) for row in changed + ROWS[4:7]] + [
        (-8, False, False),
        (90, False, False),
    ]
    assert_rows_equal(
        result.select("doc_id", "verified", col("leaf").isNotNull()), expected
    )
    assert_rows_equal(
        find_missing_leaves(result, manifest), [(ROWS[7][0], plain_leaf(ROWS[7]), 1)]
    )


def test_single_row_root_equals_leaf_hash(spark, output):
    docs = create_docs_with_ids(spark, ROWS[:1], SCHEMA)
    leaf = plain_leaf(ROWS[0])
    assert_rows_equal(
        verify_rows(docs, write_manifest(docs, output)),
        [(ROWS[0][0], leaf, leaf, leaf, [], leaf, True)],
    )


def test_empty_manifest_has_no_root_and_verifies_no_rows(spark, output):
    with pytest.raises(InputError, match="No finished manifest"):
        load_manifest(spark, output)
    manifest = write_manifest(create_docs_with_ids(spark, [], SCHEMA), output)
    assert (
        manifest.root is None
        and verify_rows(create_docs_with_ids(spark, [], SCHEMA), manifest).isEmpty()
    )
    assert rows_of(
        verify_rows(create_docs_with_ids(spark, ROWS[:1], SCHEMA), manifest), "verified"
    ) == [(False,)]

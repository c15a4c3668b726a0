"""Merkle manifest for a dataset: a single root hash that covers every row, with a short inclusion proof per row.

Each group of rows has its own hash tree, and a top-level tree (``crown``) combines the group roots. Each tree is stored
as a postorder log. A builder processes one aligned block of nodes, so it can compute its log offset independently, and
passes the block's root to the next tier. The log stores no pointers: sibling positions are derived from subtree sizes.
"""

from __future__ import annotations

import functools
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from trackyard.algorithms.ordering import with_row_number, with_running_total
from trackyard.errors import InputError
from trackyard.llm.structures.postorder import TreeShape, append_nodes
from trackyard.sources import locations
from trackyard.sources.layouts import read_layout, save_layout
from trackyard.sources.scratch import materialize

_TOP_TREE_ID = ""
_LOG_SCHEMA = "tree string, size bigint, block bigint, position bigint, digest string, is_top boolean"
_PROOF_SCHEMA = "array<struct<before: string, after: string>>"


@dataclass(frozen=True)
class ManifestSettings:
    """Manifest settings: the ``columns`` to hash, the ``group`` column, and the ``key`` used for sorting and lookup.

    Each builder hashes ``builder_levels`` levels. This limits task memory and does not affect digests or positions.
    """

    columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    key: str = "doc_id"
    arity: int = 8
    builder_levels: int = 4

    def __post_init__(self):
        if self.arity < 2 or self.builder_levels < 1:
            raise InputError(
                "A manifest needs an arity of at least 2, and at least one level for each builder."
            )

    @property
    def block_nodes(self) -> int:
        return self.arity**self.builder_levels

    def tiers(self, leaf_count: int) -> int:
        return max(
            1, -(-TreeShape(leaf_count, self.arity).height // self.builder_levels)
        )

    def levels(self, shape: TreeShape, tier: int) -> range:
        """Return the tree levels hashed in ``tier``, or an empty range if the root has already been reached."""
        return range(
            min(tier * self.builder_levels, shape.height),
            min((tier + 1) * self.builder_levels, shape.height),
        )


@dataclass(frozen=True)
class Manifest:
    """A saved manifest. ``root`` is None for an empty dataset."""

    spark: SparkSession
    folder: str
    settings: ManifestSettings
    root: str | None
    tiers: dict[str, int]

    def table(self, *path_parts: str) -> DataFrame:
        return self.spark.read.parquet(locations.child(self.folder, *path_parts))

    def log(self, forest: str = "groups") -> DataFrame:
        """Return one row (``tree``, ``position``, ``digest``) per node of the ``groups`` or ``crown`` forest."""
        *lower_tiers, top_tier = (
            self.table(forest, f"tier-{tier}") for tier in range(self.tiers[forest])
        )
        nodes = functools.reduce(
            DataFrame.union,
            (tier.where("NOT is_top") for tier in lower_tiers),
            top_tier,
        )
        return nodes.select("tree", "position", "digest")


def leaf_digest(*columns: str) -> Column:
    """Return the SHA-256 of the columns as strings, each encoded as ``<byte length>:<value>``, or ``-`` if null."""
    values = (col(name).cast("string") for name in columns)
    encoded = (
        coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
        for value in values
    )
    return sha2(concat(*encoded), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf by hashing it between its ``before`` and ``after`` siblings at each level."""
    return aggregate(
        proof,
        leaf,
        lambda acc, step: sha2(concat(step["before"], acc, step["after"]), 256),
    )


def write_manifest(
    df: DataFrame, folder: str, settings: ManifestSettings = ManifestSettings()
) -> Manifest:
    """Hash each row in full and write the trees to a new ``folder``. The input is scanned once and never shuffled.

    Leaves are sorted by key (nulls first), then by digest; each duplicate row gets its own leaf. Groups are sorted by
    the bytes of their value, with the null group first. Columns not named in ``settings`` are ignored.
    """
    spark = df.sparkSession
    folder = locations.require_new_folder(df.sparkSession, folder)
    leaves = _with_node_index(_build_leaf_records(df, settings), ["key", "copy"])
    leaves = _write_and_reload(leaves, folder, "leaves")
    subroots, group_tiers = _append_forest(
        leaves, locations.child(folder, "groups"), settings
    )
    subroots = subroots.select(
        col("tree").alias("group"), lit(_TOP_TREE_ID).alias("tree"), "digest"
    )
    subroots = _write_and_reload(
        _with_node_index(subroots, ["group"]), folder, "subroots"
    )
    roots, top_tree_tiers = _append_forest(
        subroots, locations.child(folder, "crown"), settings
    )
    root = next((row.digest for row in roots.collect()), None)
    tiers = {"groups": group_tiers, "crown": top_tree_tiers}
    save_layout(
        spark,
        folder,
        "manifest",
        {"settings": asdict(settings), "root": root, "tiers": tiers},
    )
    return Manifest(spark, folder, settings, root, tiers)


def load_manifest(spark: SparkSession, folder: str) -> Manifest:
    metadata = read_layout(spark, folder, "manifest")
    if not metadata:
        raise InputError(f"No finished manifest lies at '{folder}'.")
    settings = ManifestSettings(
        **metadata["settings"] | {"columns": tuple(metadata["settings"]["columns"])}
    )
    return Manifest(spark, folder, settings, metadata["root"], metadata["tiers"])


def verify_rows(df: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify arbitrary rows against a manifest, returning one result per input row.

    Each result has the key, the recorded ``leaf`` with its ``subroot``, ``root`` and ``proof``, the ``folded_root``
    recomputed from the row's current values, and a ``verified`` flag. Rows with the same key (including null) are
    matched to that key's leaves in digest order. Unmatched rows get only the root and are not verified.
    """
    settings = manifest.settings
    recorded = manifest.table("leaves")
    current = _build_leaf_records(df, settings).select(
        "key", "copy", col("digest").alias("present")
    )
    joined = materialize(current.join(recorded, ["key", "copy"], "left"))
    matched = joined.where(col("tree").isNotNull())

    subroots = manifest.table("subroots").join(
        matched.select(col("tree").alias("group")).distinct(), "group"
    )
    top_root = (
        subroots.select("tree")
        .distinct()
        .withColumn("proof", array().cast(_PROOF_SCHEMA))
    )
    subroots = _with_proofs(
        subroots.withColumnRenamed("digest", "subroot"), top_root, manifest, "crown"
    )
    proofs = _with_proofs(
        matched,
        subroots.select(col("group").alias("tree"), "subroot", "proof"),
        manifest,
        "groups",
    )
    results = proofs.unionByName(
        joined.where(col("tree").isNull()), allowMissingColumns=True
    ).select(
        col("key.value").alias(settings.key),
        col("digest").alias("leaf"),
        "subroot",
        lit(manifest.root).cast("string").alias("root"),
        "proof",
        compute_root_from_proof(col("present"), col("proof")).alias("folded_root"),
    )
    return results.withColumn(
        "verified", coalesce(col("folded_root") == col("root"), lit(False))
    )


def find_missing_leaves(results: DataFrame, manifest: Manifest) -> DataFrame:
    """Return the key, ``leaf`` and number of ``copies`` of recorded leaves missing from ``verify_rows`` results."""
    key = manifest.settings.key
    recorded = (
        manifest.table("leaves")
        .select("key.value", "digest", lit(1))
        .toDF(key, "leaf", "copies")
    )
    count_deltas = recorded.union(
        results.where(col("leaf").isNotNull()).select(key, "leaf", lit(-1))
    )
    return (
        count_deltas.groupBy(key, "leaf")
        .agg(F.sum("copies").alias("copies"))
        .where("copies > 0")
    )


def _build_leaf_records(df: DataFrame, settings: ManifestSettings) -> DataFrame:
    """Return each row's ``tree``, ``digest``, ``copy`` number and ``key`` (wrapped in a struct for null-safe joins)."""
    hashed = df.select(
        concat_ws("=", lit(settings.group), col(settings.group).cast("string")).alias(
            "tree"
        ),
        leaf_digest(*settings.columns).alias("digest"),
        struct(col(settings.key).alias("value")).alias("key"),
        monotonically_increasing_id().alias("row"),
    )
    return with_row_number(
        materialize(hashed), ["key"], ["digest", "row"], "copy"
    ).drop("row")


def _with_node_index(nodes: DataFrame, order_by: list[str]) -> DataFrame:
    """Add each node's zero-based ``index`` within its tree, and the tree's ``size``."""
    counted = with_running_total(nodes, ["tree"], order_by, lit(1))
    index = col("running_total") - 1
    size = col("group_total")
    return counted.select(*nodes.columns, index.alias("index"), size.alias("size"))


def _append_forest(
    leaves: DataFrame, folder: str, settings: ManifestSettings
) -> tuple[DataFrame, int]:
    """Write the logs of all trees, tier by tier, and return their roots and the number of tiers."""
    nodes = leaves.select("tree", "size", "index", "digest")
    tier_count = settings.tiers(nodes.agg(F.max("size")).first()[0] or 0)
    for tier in range(tier_count):
        blocks = nodes.withColumn("block", _block(settings)).groupBy(
            "tree", "size", "block"
        )
        tier_log = _write_and_reload(
            blocks.applyInArrow(_make_tree_builder(settings, tier), _LOG_SCHEMA),
            folder,
            f"tier-{tier}",
        )
        nodes = tier_log.where("is_top").select(
            "tree", "size", col("block").alias("index"), "digest"
        )
    return nodes, tier_count


def _make_tree_builder(settings: ManifestSettings, tier: int):
    def build_subtree(key, nodes):
        tree, size, block = key
        shape, digests = (
            TreeShape(size.as_py(), settings.arity),
            nodes.sort_by("index")["digest"].to_pylist(),
        )
        log_entries = append_nodes(
            shape,
            settings.levels(shape, tier),
            block.as_py() * settings.block_nodes,
            digests,
        )
        positions, digests = zip(*log_entries)
        key_columns = {
            name: pa.repeat(value, len(digests))
            for name, value in zip(("tree", "size", "block"), key)
        }
        is_top = [position == positions[-1] for position in positions]
        return pa.table(
            key_columns | {"position": positions, "digest": digests, "is_top": is_top}
        )

    return build_subtree


def _with_proofs(
    leaves: DataFrame, roots: DataFrame, manifest: Manifest, forest: str
) -> DataFrame:
    """Join each leaf to its tree's row in ``roots`` and extend that row's ``proof`` down to the leaf.

    Tiers are read top-down. The proof above a block is computed once for all of its leaves, which keeps nodes near the
    root from becoming hot keys. Only blocks that contain a requested leaf are sent to Python.
    """
    settings = manifest.settings
    parent_proofs = roots.withColumn("block", lit(0).cast("bigint"))
    inherited_schema = roots.drop("tree").schema.toNullable().toDDL()
    for tier in reversed(range(manifest.tiers[forest])):
        ancestor_index = expr(f"index DIV {settings.block_nodes**tier}").alias("index")
        targets = (
            leaves.select("tree", "size", ancestor_index).distinct() if tier else leaves
        )
        log = manifest.table(forest, f"tier-{tier}").groupBy("tree", "block")
        segments = log.agg(
            collect_list(struct("position", "digest")).alias("nodes")
        ).join(parent_proofs, ["tree", "block"])
        targets_by_block = targets.withColumn("block", _block(settings)).groupBy(
            "tree", "block"
        )
        proofs = targets_by_block.cogroup(
            segments.groupBy("tree", "block")
        ).applyInArrow(
            _make_proof_builder(settings, tier),
            f"{targets.schema.toNullable().toDDL()}, {inherited_schema}",
        )
        parent_proofs = proofs.select(*roots.columns, col("index").alias("block"))
    return proofs


def _make_proof_builder(settings: ManifestSettings, tier: int):
    proof_type = to_arrow_type(DataType.fromDDL(_PROOF_SCHEMA))

    def build_proofs(targets, segment):
        (parent,) = segment.drop_columns(["tree", "block", "nodes"]).to_pylist()
        digest_by_position = dict(
            zip(*(field.to_pylist() for field in segment["nodes"][0].values.flatten()))
        )
        shape = TreeShape(targets["size"][0].as_py(), settings.arity)
        levels = settings.levels(shape, tier)

        @functools.cache
        def get_sibling_digests(level: int, parent_index: int) -> list[str]:
            return [
                digest_by_position[position]
                for position in shape.run_positions(level, parent_index)
            ]

        @functools.cache
        def get_proof(level: int, index: int) -> list[dict]:
            if level not in levels:
                return parent["proof"]
            parent_index, offset = divmod(index, settings.arity)
            digests = get_sibling_digests(level, parent_index)
            step = {
                "before": "".join(digests[:offset]),
                "after": "".join(digests[offset + 1 :]),
            }
            return [step, *get_proof(level + 1, parent_index)]

        proofs = pa.array(
            [get_proof(levels.start, index) for index in targets["index"].to_pylist()],
            proof_type,
        )
        new_columns = {
            name: (
                proofs if name == "proof" else pa.repeat(segment[name][0], len(targets))
            )
            for name in parent
        }
        return pa.table(
            {name: targets[name] for name in targets.column_names if name != "block"}
            | new_columns
        )

    return build_proofs


def _block(settings: ManifestSettings) -> Column:
    return expr(f"index DIV {settings.block_nodes}")


def _write_and_reload(df: DataFrame, folder: str, name: str) -> DataFrame:
    df.write.parquet(locations.child(folder, name))
    return df.sparkSession.read.schema(df.schema).parquet(locations.child(folder, name))

"""A Merkle manifest with a corpus digest, per-source digests and per-document inclusion proofs.

A document's leaf is the SHA-256 of its fields. Within a source, leaves are sorted by ``doc_id``
and every three consecutive nodes are hashed into a parent until only the ``subroot`` remains.
The subroots, sorted by source, are combined into the ``root`` in the same way. Digests are hashed
as lower-case hex, and a trailing group of one or two nodes is hashed like any other.

Trees are partitioned into tiles of a few levels, so no task holds more than a few thousand nodes,
regardless of the size or number of sources. Digests propagate up through the tiles and proof paths
propagate back down, after which each tile can prove or replace its leaves independently.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gigatlas.llm.batches import Batches, map_batches
from gigatlas.llm.midstates import FAN_OUT, Tile
from gigatlas.operators.lookups import join_lookup, prepare_join_keys, salted_join
from gigatlas.operators.ranks import running_totals
from gigatlas.sources.scratch import materialise

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
TILE_HEIGHT = 7

_ROWS_NUMBERED_TOGETHER = 100_000
_PROOF_TYPE = "array<struct<left string, right string>>"
_FOLDED_PROOF_SCHEMA = f"doc_id long, leaf string, proof {_PROOF_TYPE}, presented_leaf string, folded_root string"
_TILE_KEYS = ["tree", "tile"]


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Hash a row's fields with SHA-256, each as ``<byte length>:<text>``, or ``-`` if null."""
    texts = (F.col(name).cast("string") for name in fields)
    prefixed = (F.concat(F.octet_length(text), F.lit(":"), text) for text in texts)
    return F.sha2(F.concat(*(F.coalesce(field, F.lit("-")) for field in prefixed)), 256)


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. Verifying it needs only a trusted root."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


def _with_positions(nodes: DataFrame, *order_by: str) -> DataFrame:
    """Add each node's ``position`` in its ``tree``, and the ``width`` of that tree's level."""
    # The row id is an arbitrary tiebreaker that lets range boundaries fall between identical rows.
    sort_key = F.struct(*order_by, F.monotonically_increasing_id().alias("row"))
    materialised = materialise(
        nodes.select("tree", sort_key.alias("node"), F.expr("1 AS n")), "nodes"
    )
    totals = running_totals(
        materialised, ["tree"], "node", range_rows=_ROWS_NUMBERED_TOGETHER
    )
    numbered = totals.selectExpr(
        "tree", "node.*", "n_below AS position", "n_total AS width"
    )
    return numbered.drop("row")


def _map_tiles(
    tiles: DataFrame,
    func: Callable[[Tile, pa.StructScalar], dict],
    columns: str,
    *keep_cols: str,
) -> DataFrame:
    """Apply ``func`` to each tile and append the tile's ``keep_cols`` to every output row."""

    def process_tile(
        batch: pa.RecordBatch, index: int, row: pa.StructScalar
    ) -> pa.RecordBatch:
        root_path = [
            (step["left"].encode(), step["right"].encode())
            for step in row["above"].as_py()
        ]
        nodes = row["digests"].values.cast(pa.binary()).to_pylist()
        result = pa.record_batch(
            func(Tile(nodes, row["height"].as_py(), root_path), row)
        )
        passthrough = batch.select(keep_cols).take(np.full(result.num_rows, index))
        return pa.record_batch(
            [*result.columns, *passthrough.columns], [*result.column_names, *keep_cols]
        )

    def process_partition(batches: Batches) -> Batches:
        for batch in batches:
            rows = enumerate(batch.to_struct_array())
            yield pa.concat_batches(
                [process_tile(batch, index, row) for index, row in rows]
            )

    passthrough_fields = (
        f"{name} {dtype}" for name, dtype in tiles.select(*keep_cols).dtypes
    )
    return map_batches(
        tiles, process_partition, ", ".join([columns, *passthrough_fields])
    )


def _build_tiles(nodes: DataFrame, tile_height: int) -> DataFrame:
    """Group numbered nodes into tiles, each with its tree's ``root`` and the proof ``above`` it.

    A tile holds its nodes' ``digests`` and their caller-supplied identifiers, ``names``.
    """
    tile_size = FAN_OUT**tile_height
    height_sql = " + ".join(
        f"int(width > {FAN_OUT**level})" for level in range(tile_height)
    )
    tiles = materialise(
        nodes.groupBy("tree", F.expr(f"position div {tile_size} AS tile"), "width")
        .agg(
            F.expr("sort_array(collect_list(struct(position, digest, name))) AS nodes")
        )
        .selectExpr(
            *(
                *_TILE_KEYS,
                "width",
                f"{height_sql} AS height",
                f"CAST(array() AS {_PROOF_TYPE}) AS above",
            ),
            *("nodes.digest AS digests", "nodes.name AS names"),
        ),
        "tiles",
    )

    def get_tile_root(tile: Tile, _: pa.StructScalar) -> dict:
        return {"digest": [tile.top.decode()]}

    tile_roots = _map_tiles(
        tiles.drop("names"),
        get_tile_root,
        "digest string",
        *_TILE_KEYS,
        "width",
        "above",
    )
    tile_roots = materialise(tile_roots, "tile-tops")
    paths = tile_roots.filter(f"width <= {tile_size}").selectExpr(
        *_TILE_KEYS, "above", "digest AS root"
    )
    upper_nodes = tile_roots.filter(f"width > {tile_size}").selectExpr(
        "tree",
        "digest",
        "tile AS name",
        "tile AS position",
        f"(width - 1) div {tile_size} + 1 AS width",
    )
    if not upper_nodes.isEmpty():
        paths = paths.union(
            _build_proofs(upper_nodes, tile_height).select(
                "tree", "name", "proof", "root"
            )
        )
    return tiles.drop("above").join(paths, _TILE_KEYS)


def _build_proofs(nodes: DataFrame, tile_height: int) -> DataFrame:
    """Return each numbered node's ``name`` and ``proof``, with the ``root`` of its ``tree``."""

    def get_tile_proofs(tile: Tile, row: pa.StructScalar) -> dict:
        return {"name": row["names"].values, "proof": tile.proofs()}

    columns = f"name {dict(nodes.dtypes)['name']}, proof {_PROOF_TYPE}"
    return _map_tiles(
        _build_tiles(nodes, tile_height), get_tile_proofs, columns, "tree", "root"
    )


def build_manifest(
    docs: DataFrame,
    path: str,
    fields: Sequence[str] = FIELDS,
    tile_height: int = TILE_HEIGHT,
) -> "Manifest":
    """Write the manifest to the new directory ``path``. Texts are read once and never shuffled.

    Every row becomes a leaf. Null and empty fields hash differently, and texts are never
    truncated. Sources are sorted bytewise, nulls first. Null ids sort first within a source, and
    rows with duplicate ids are ordered by leaf digest. Columns outside ``fields`` are ignored, and
    empty input produces a manifest with no root. ``tile_height`` affects only task size.
    """
    tree = F.coalesce(F.concat(F.lit("+"), F.col("source").cast("string")), F.lit(""))
    leaves = docs.select(
        tree.cast("binary").alias("tree"),
        F.col("doc_id").cast("bigint").alias("name"),
        leaf_digest(fields).alias("digest"),
    )
    tiles = materialise(
        _build_tiles(_with_positions(leaves, "name", "digest"), tile_height),
        "source-trees",
    )
    subroots = tiles.filter("tile = 0").selectExpr(
        "X'' AS tree", "tree AS name", "root AS digest"
    )
    subroot_proofs = _build_proofs(
        _with_positions(subroots, "name", "digest"), tile_height
    )
    tiles_with_root = join_lookup(
        tiles.withColumnRenamed("root", "subroot"),
        subroot_proofs.selectExpr("name AS tree", "proof", "root"),
        ["tree"],
        spread_by="tile",
    )
    tiles_with_root.selectExpr(
        *(
            *_TILE_KEYS,
            "height",
            "digests",
            "names AS doc_ids",
            "concat(above, proof) AS above",
        ),
        *("if(tree = X'', NULL, string(substr(tree, 2))) AS source", "width AS n_docs"),
        *("subroot", "root"),
    ).write.parquet(path)
    return Manifest.load(docs.sparkSession, path, fields)


@dataclass(frozen=True)
class Manifest:
    """A stored manifest: leaf tiles with their proof paths, and the names of the hashed fields."""

    tiles: DataFrame
    fields: Sequence[str] = FIELDS

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, fields: Sequence[str] = FIELDS
    ) -> "Manifest":
        return cls(spark.read.parquet(path), fields)

    def sources(self) -> DataFrame:
        """Return one row per ``source`` with its ``n_docs``, ``subroot`` and the ``root``."""
        return self.tiles.filter("tile = 0").select(
            "source", "n_docs", "subroot", "root"
        )

    def _entries(self) -> DataFrame:
        explode_sql = "posexplode(arrays_zip(doc_ids, digests)) AS (slot, entry)"
        return self.tiles.selectExpr(*_TILE_KEYS, explode_sql).selectExpr(
            *_TILE_KEYS, "slot", "entry.doc_ids AS doc_id", "entry.digests AS leaf"
        )

    def _presented(self, docs: DataFrame) -> DataFrame:
        """Return the leaf digests of ``docs`` for each tile, aligned with the tile's own leaves."""
        join_key = F.coalesce(
            F.col("doc_id").cast("bigint").cast("string"), F.lit("")
        ).alias("id")
        leaves = materialise(
            docs.select(join_key, leaf_digest(self.fields).alias("leaf")), "leaves"
        )
        by_id = leaves.groupBy("id").agg(
            F.min("leaf").alias("lowest"), F.count("*").alias("n")
        )
        by_id = materialise(by_id, "leaves-by-id")
        duplicate_ids = prepare_join_keys(by_id.filter("n > 1").select("id"))
        candidates = leaves.join(duplicate_ids, "id", "left_semi").selectExpr(
            "leaf", "leaf AS intact"
        )

        entries = self._entries().select(
            "*", join_key, F.xxhash64(*_TILE_KEYS, "slot").alias("lot")
        )
        entries = join_lookup(
            entries, candidates.distinct(), ["leaf"], "left", spread_by="lot"
        )
        leaves_sql = "sort_array(collect_list(struct(slot, coalesce(intact, lowest) AS leaf))).leaf"
        return (
            salted_join(entries, by_id, ["id"], "left", spread_by="lot")
            .groupBy(*_TILE_KEYS)
            .agg(F.expr(leaves_sql).alias("presented"))
        )

    def audit(self, docs: DataFrame) -> DataFrame:
        """Verify a copy of the corpus against the manifest, returning one row per manifest entry.

        Each row has the manifest's ``doc_id``, ``source``, ``leaf``, ``subroot`` and ``root``, and
        the ``proof``: the ``left`` and ``right`` siblings at each level. ``folded_root`` is the
        root recomputed from the parents' midstates with only this leaf replaced by the
        ``presented_leaf`` from ``docs``. The document is ``verified`` if that equals ``root``.

        Documents missing from ``docs`` have nulls in both columns and are not verified. For
        duplicate ids in ``docs``, including null, an unchanged row is preferred, then the row with
        the lowest leaf digest. For rows missing from the manifest, see :meth:`unlisted`.
        """

        def recompute_roots(tile: Tile, row: pa.StructScalar) -> dict:
            presented = row["presented"].values
            leaves = enumerate(presented.cast(pa.binary()).to_pylist())
            roots = [leaf and tile.fold(position, leaf) for position, leaf in leaves]
            return {
                "doc_id": row["doc_ids"].values,
                "leaf": row["digests"].values,
                "proof": tile.proofs(),
                "presented_leaf": presented,
                "folded_root": pa.array(roots, pa.string()),
            }

        tiles = self.tiles.join(self._presented(docs), _TILE_KEYS)
        results = _map_tiles(
            tiles, recompute_roots, _FOLDED_PROOF_SCHEMA, "source", "subroot", "root"
        )
        return results.withColumn("verified", F.expr("folded_root <=> root"))

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the distinct ``doc_id`` and ``leaf`` of added or modified rows in ``docs``."""
        leaves = docs.select(
            "doc_id", leaf_digest(self.fields).alias("leaf")
        ).distinct()
        return leaves.join(
            self._entries().select("leaf").distinct(), "leaf", "left_anti"
        )

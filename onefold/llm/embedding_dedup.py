"""Deduplicate similar embeddings: prune pairs with binary quantization, then verify the candidates exactly."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.llm import binary_codes
from onefold.llm.arrays import binary_array, flatten_binary_array
from onefold.llm.cells import MAX_MATRIX_ENTRIES, FLOAT32_TOLERANCE, assign_cells
from onefold.llm.graph import (
    compare_in_tiles,
    component_leaders,
    local_connected_components,
)
from onefold.llm.rows import unwrap_rows, wrap_rows
from onefold.llm.scratch import ScratchSpace
from onefold.llm.tasks import Columns, arrow_schema, numpy_columns, ship_package
from onefold.operators.joins import lookup_join

TILE_ROWS = 1500
FLOAT16_ROUNDOFF = 2.0**-11
IS_COMPARABLE_SQL = "label IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
QUANTIZED_SCHEMA = "node bigint, direction binary, code binary, factor float, radius float, home bigint, cells array<bigint>"
VECTOR_SUMS_SCHEMA = "space bigint, dimension int, total double"
SPACE_KEY = ["label", "dimensions"]


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    *,
    confidence: float = 5.0,
    cell_rows: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``, ``label``) with the same label and cosine similarity >= ``threshold``.

    Adds ``n_links``, the number of other rows linked directly; ``component_id``, the minimum ``vec_id`` in the
    connected component; and ``kept``, whether the row has that id. Existing columns with these names are replaced.

    Identical vectors are deduplicated before comparison. Each label's unit vectors are mean-centered to remove
    their common direction, then partitioned into one cell per ``cell_rows`` vectors. A vector also probes any cell
    whose boundary is close enough for it to contain a match. Large cells are compared in tiles without dropping pairs.
    Similarity is first estimated from binary codes. Only pairs whose upper bound reaches the threshold have their
    full vectors fetched and their cosine computed in double precision. There are thus no false positives, and a link
    is missed only if the error exceeds ``confidence`` standard errors. Cost is still quadratic if most pairs link.

    A row has no links if its label is null, or its vector is null, empty, zero, or has a null or non-finite
    component. Vectors of different dimensions never link. Duplicate rows link to each other. A null ``vec_id``
    sorts last.
    Empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    ship_package(embeddings.sparkSession)
    search = _SimilaritySearch(threshold, confidence, seed)
    wrapped_df = wrap_rows(
        embeddings,
        label=F.col("label"),
        vector=F.col("embedding").cast("array<double>"),
    )
    with ScratchSpace(embeddings.sparkSession) as scratch:
        grouped = wrapped_df.filter(IS_COMPARABLE_SQL).groupBy("label", "vector")
        distinct_df = grouped.agg(
            F.count("*").alias("copies"), F.min("row.vec_id").alias("id")
        )
        nodes_df = distinct_df.selectExpr(
            "*", "size(vector) AS dimensions", "monotonically_increasing_id() AS node"
        )
        nodes_df = scratch.table(nodes_df, "vectors")

        links_df = _links(
            nodes_df, _coded(nodes_df, search, cell_rows, scratch), search, scratch
        )
        degrees_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
        leaders_df = component_leaders(
            nodes_df, links_df.selectExpr("node AS a", "linked_to AS b")
        )
        results_df = (
            nodes_df.join(degrees_df, "node", "left")
            .join(leaders_df, "node", "left")
            .selectExpr(
                "label",
                "vector",
                "coalesce(links, 0) + copies - 1 AS n_links",
                "coalesce(component_id, id) AS least_id",
            )
        )
        results_df = scratch.keep(results_df, "similar-embeddings")

    component_id = F.coalesce("least_id", "row.vec_id")
    new_cols = {
        "n_links": F.coalesce("n_links", F.lit(0)),
        "component_id": component_id,
        "kept": component_id.eqNullSafe(F.col("row.vec_id")),
    }
    return unwrap_rows(
        lookup_join(wrapped_df, results_df, ["label", "vector"], "left").withColumns(
            new_cols
        ),
        *new_cols,
    )


def _coded(
    nodes_df: DataFrame,
    search: _SimilaritySearch,
    cell_rows: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Quantize nodes into ``QUANTIZED_SCHEMA`` columns, plus a ``space`` id for their label and dimensionality."""
    spaces_df = nodes_df.groupBy(*SPACE_KEY).agg(
        F.min("node").alias("space"), F.count("*").alias("members")
    )
    spaces_df = scratch.table(spaces_df.filter("members > 1"), "spaces")
    members_df = lookup_join(nodes_df, spaces_df, SPACE_KEY)
    partial_sums_df = members_df.select("space", "vector").mapInArrow(
        partial(_sum_unit_vectors, arrow_schema(VECTOR_SUMS_SCHEMA)), VECTOR_SUMS_SCHEMA
    )
    totals_df = partial_sums_df.groupBy("space", "dimension").agg(
        F.sum("total").alias("total")
    )
    totals_df = totals_df.groupBy("space").agg(
        F.expr("array_sort(collect_list(struct(dimension, total))).total AS total")
    )
    # Materialize the totals so that retried tasks center their vectors on exactly the same centroid.
    with_totals_df = lookup_join(
        members_df, scratch.table(totals_df, "centres"), ["space"]
    ).selectExpr(
        "node",
        "vector",
        "total",
        "members",
        "dimensions",
        f"ceil(members / {cell_rows}) AS cell_count",
    )
    quantized_df = with_totals_df.mapInArrow(
        partial(search.encode, arrow_schema(QUANTIZED_SCHEMA)), QUANTIZED_SCHEMA
    )
    return scratch.table(
        quantized_df.join(members_df.select("node", "space"), "node"), "codes"
    )


def _links(
    nodes_df: DataFrame,
    quantized_df: DataFrame,
    search: _SimilaritySearch,
    scratch: ScratchSpace,
) -> DataFrame:
    """Find candidate pairs in each cell using binary codes, then verify them against the full vectors."""
    queries_df = quantized_df.selectExpr(
        "node", "space", "explode(cells) AS cell", "true AS is_left", "1 AS weight"
    )
    targets_df = quantized_df.selectExpr(
        "node", "space", "home AS cell", "false AS is_left", "1 AS weight"
    )
    cell_key = ["space", "cell"]
    schema = "node bigint, space bigint, cell bigint, is_left boolean"
    candidates_df = compare_in_tiles(
        queries_df.union(targets_df),
        cell_key,
        quantized_df.drop("cells"),
        search.screen,
        schema,
        TILE_ROWS,
    )
    candidates_df = scratch.table(
        candidates_df.distinct().withColumn("weight", F.lit(1)), "undecided"
    )

    vectors_df = quantized_df.join(
        candidates_df.select("node").distinct(), "node", "left_semi"
    )
    vectors_df = scratch.table(
        vectors_df.join(nodes_df.select("node", "vector", "copies"), "node"),
        "undecided-vectors",
    )
    schema = "node bigint, links bigint, linked_to bigint"
    return scratch.table(
        compare_in_tiles(
            candidates_df, cell_key, vectors_df, search.link, schema, TILE_ROWS
        ),
        "links",
    )


def _sum_unit_vectors(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the partial sum of unit vectors per space for each batch."""
    for batch in batches:
        lengths = batch["vector"].value_lengths().to_numpy()
        for length in np.unique(lengths):
            group = batch.filter(lengths == length)
            spaces, space_indices = np.unique(
                group["space"].to_numpy(), return_inverse=True
            )
            totals = np.zeros((len(spaces), length))
            np.add.at(totals, space_indices, _normalize_vectors(group["vector"]))
            columns = [
                np.repeat(spaces, length),
                np.tile(np.arange(length), len(spaces)),
                totals.ravel(),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)


@dataclass(frozen=True)
class _SimilaritySearch:
    threshold: float
    confidence: float
    seed: int

    def encode(
        self, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Encode vectors as ``QUANTIZED_SCHEMA`` batches. Rows must include their space's ``total`` and ``members``."""
        for batch in batches:
            shapes = np.column_stack(numpy_columns(batch, "dimensions", "cell_count"))
            for dimensions, cell_count in np.unique(shapes, axis=0).tolist():
                group = batch.filter((shapes == (dimensions, cell_count)).all(axis=1))
                chunk_size = MAX_MATRIX_ENTRIES // (dimensions * isqrt(cell_count)) + 1
                for start in range(0, len(group), chunk_size):
                    columns = self._encoded(
                        group[start : start + chunk_size], cell_count
                    )
                    yield pa.RecordBatch.from_arrays(columns, schema=schema)

    def _encoded(self, batch: pa.RecordBatch, cell_count: int) -> list:
        """Split each centered vector into a radius and a rotated direction, quantize the latter, and assign cells."""
        centered = (
            _normalize_vectors(batch["vector"])
            - _to_matrix(batch["total"]) / batch["members"].to_numpy()[:, None]
        )
        radii = np.linalg.norm(centered, axis=1, keepdims=True)
        # A vector equal to the centroid has no direction, so any unit vector works.
        directions = np.divide(
            centered,
            radii,
            out=np.full_like(centered, centered.shape[1] ** -0.5),
            where=radii > 0,
        )
        rotated = binary_codes.rotate_vectors(directions, self.seed)
        codes, factors = binary_codes.quantize(rotated)
        cells = assign_cells(
            centered, cell_count, self.reach(centered.shape[1]), self.seed
        )
        return [
            batch["node"],
            _pack_matrix(rotated.astype(np.float16)),
            _pack_matrix(codes),
            factors,
            radii.ravel(),
            *cells,
        ]

    def reach(self, dimensions: int) -> float:
        """Return the probe radius. In a cross-cell pair, one vector is within half their distance of the boundary."""
        return (
            (2 - 2 * self.threshold) ** 0.5
            * min(1, self.confidence / dimensions**0.5)
            / 2
        )

    def screen(self, queries: pa.Table, targets: pa.Table) -> Columns:
        """Return the nodes in a tile that belong to at least one candidate pair."""
        is_candidate = self._undecided(queries, targets)
        is_candidate &= np.not_equal.outer(
            queries["node"].to_numpy(), targets["node"].to_numpy()
        )
        candidates = pa.concat_tables(
            [
                queries.filter(is_candidate.any(axis=1)),
                targets.filter(is_candidate.any(axis=0)),
            ]
        )
        cell = pa.repeat(targets["home"][0], len(candidates))
        return {
            "node": candidates["node"],
            "space": candidates["space"],
            "cell": cell,
            "is_left": candidates["is_left"],
        }

    def link(self, queries: pa.Table, targets: pa.Table) -> Columns:
        """Verify a tile's candidate pairs and return each linked node's neighbor row count and local component root."""
        tile = pa.concat_tables([queries, targets])
        unit_vectors, (nodes, row_counts) = _normalize_vectors(
            tile["vector"].combine_chunks()
        ), numpy_columns(tile, "node", "copies")
        left, right = (
            self._undecided(queries, targets) & _canonical_pair_mask(queries, targets)
        ).nonzero()
        right += len(queries)

        is_match = np.zeros(len(left), bool)
        chunk_size = MAX_MATRIX_ENTRIES // unit_vectors.shape[1] + 1
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(left), chunk_size)
        ):
            is_match[chunk] = (
                np.einsum(
                    "ij,ij->i", unit_vectors[left[chunk]], unit_vectors[right[chunk]]
                )
                >= self.threshold
            )
        left, right = left[is_match], right[is_match]

        degrees = np.bincount(left, row_counts[right], len(nodes)) + np.bincount(
            right, row_counts[left], len(nodes)
        )
        roots = nodes[local_connected_components(left, right, len(nodes))]
        has_links = degrees > 0
        return {
            "node": nodes[has_links],
            "links": degrees[has_links].astype(np.int64),
            "linked_to": roots[has_links],
        }

    def _undecided(self, queries: pa.Table, targets: pa.Table) -> np.ndarray:
        """Return a mask of candidate pairs, whose estimated similarity is too high to prune.

        The law of cosines converts the similarity threshold into a minimum inner product of the centered directions.
        """
        codes, (factors, radii) = _unpack_matrix(
            targets["code"], np.uint8
        ), numpy_columns(targets, "factor", "radius")
        query_radii = queries["radius"].to_numpy()[:, None]
        scales = np.maximum(query_radii * radii, FLOAT32_TOLERANCE**2)
        min_inner_products = (
            (query_radii**2 + radii**2) / 2 - (1 - self.threshold + FLOAT32_TOLERANCE)
        ) / scales
        errors = binary_codes.standard_errors(
            factors, 8 * codes.shape[1], min_inner_products.clip(0, 1)
        )
        directions = _unpack_matrix(queries["direction"], np.float16).astype(np.float32)
        estimates = binary_codes.estimate_inner_products(directions, codes, factors)
        return (
            estimates + self.confidence * errors + FLOAT16_ROUNDOFF / factors
            >= min_inner_products
        )


def _canonical_pair_mask(queries: pa.Table, targets: pa.Table) -> np.ndarray:
    """Mask out duplicate pairs: when two vectors probe each other's home cell, keep the lower node as the query."""
    home_cells, home_indices = np.unique(
        queries["home"].to_numpy(), return_inverse=True
    )
    probe_lists = targets["cells"].combine_chunks()
    cells = probe_lists.flatten().to_numpy()
    target_indices = probe_lists.value_parent_indices().to_numpy()
    is_probed = np.zeros((len(home_cells), len(targets)), bool)
    is_query_home = np.isin(cells, home_cells)
    is_probed[
        home_cells.searchsorted(cells[is_query_home]), target_indices[is_query_home]
    ] = True
    return ~is_probed[home_indices] | np.less.outer(
        queries["node"].to_numpy(), targets["node"].to_numpy()
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize vectors of equal dimension, applying max-abs scaling first to avoid overflow and underflow."""
    matrix = _to_matrix(vectors)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _pack_matrix(matrix: np.ndarray) -> pa.Array:
    return binary_array(matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1))


def _unpack_matrix(rows: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return (
        flatten_binary_array(rows.combine_chunks())[0]
        .view(dtype)
        .reshape(len(rows), -1)
    )

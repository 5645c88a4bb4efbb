"""Executor-side vector hashing and tiled comparison for embedding near-deduplication."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickmill.llm.lattice import LatticeIndex
from clickmill.llm.words import find_run_boundaries

TILE_EDGES_SCHEMA = "node long, links long, neighbour long"

_VALUES_PER_STEP = 1 << 18


def with_cells(
    batches: Iterable[pa.RecordBatch], index: LatticeIndex
) -> Iterator[pa.RecordBatch]:
    """Add the ``cells`` of each ``embedding``. Vectors of different dimensions share no cell."""
    for batch in batches:
        dims = pc.list_value_length(batch["embedding"])
        for dim in dims.unique().to_pylist():
            same_dim_rows = batch.filter(pc.equal(dims, dim))
            slice_size = _VALUES_PER_STEP // dim + 1
            for start in range(0, len(same_dim_rows), slice_size):
                rows = same_dim_rows[start : start + slice_size]
                cells = index.cells(
                    _to_unit_vectors(rows["embedding"].flatten().to_numpy(), len(rows))
                )
                offsets = np.arange(0, cells.size + 1, cells.shape[1], dtype=np.int32)
                yield rows.append_column(
                    "cells", pa.ListArray.from_arrays(offsets, cells.ravel())
                )


def find_tile_edges(rows: pa.Table, index: LatticeIndex, threshold: float) -> pa.Table:
    """Compare vectors by cosine similarity in each ``tile`` (one or two blocks of a ``cell``).

    Individual pairs are not returned. Each matched vector gets one row per tile, with its number of
    new ``links`` and a ``neighbour`` in the same connected component.
    """
    rows = rows.sort_by([("tile", "ascending"), ("block", "ascending")])
    node, copies, cell, block, paired_block = (
        rows[name].to_numpy()
        for name in ("node", "copies", "cell", "block", "paired_block")
    )
    clique = rows["clique"].fill_null(0).to_numpy()
    cells = (
        pc.list_flatten(rows["cells"]).to_numpy().reshape(len(rows), index.tables, -1)
    )
    vectors = rows["embedding"].combine_chunks()
    values = vectors.values.to_numpy()
    offsets = vectors.offsets.to_numpy()

    edges = [np.empty((3, 0), np.int64)]
    boundaries = find_run_boundaries(rows["tile"].to_numpy())
    has_multiple_rows = np.diff(boundaries) > 1
    for start, end in zip(
        boundaries[:-1][has_multiple_rows], boundaries[1:][has_multiple_rows]
    ):
        unit_vectors = _to_unit_vectors(
            values[offsets[start] : offsets[end]], end - start
        )
        if block[start] == paired_block[start]:
            left, right = np.nonzero(unit_vectors @ unit_vectors.T >= threshold)
        else:
            split = np.searchsorted(block[start:end], block[start], side="right")
            left, right = np.nonzero(
                unit_vectors[:split] @ unit_vectors[split:].T >= threshold
            )
            right += split
        cliques = clique[start:end]
        is_new = (left < right) & (
            (cliques[left] != cliques[right]) | (cliques[left] == 0)
        )
        if not is_new.any():
            continue
        left, right = _dedupe_pairs_across_cells(
            left[is_new], right[is_new], cells[start:end], cell[start]
        )
        src = np.concatenate([left, right])
        dst = np.concatenate([right, left])
        links = np.bincount(src, copies[start + dst], end - start).astype(np.int64)
        roots = start + _find_component_roots(end - start, left, right)
        edges.append(np.stack([node[start:end], links, node[roots]])[:, links > 0])
    return pa.table(dict(zip(("node", "links", "neighbour"), np.hstack(edges))))


def _to_unit_vectors(values: np.ndarray, num_vectors: int) -> np.ndarray:
    vectors = values.astype(np.float64).reshape(num_vectors, -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.square(vectors).sum(axis=1, keepdims=True))


def _dedupe_pairs_across_cells(
    left: np.ndarray, right: np.ndarray, cells: np.ndarray, cell: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep each pair only in its shared cell with the smallest key, to avoid double counting."""
    for keys in cells.transpose(1, 0, 2):
        left_keys = keys[left][:, :, None]
        keep_mask = ~((left_keys < cell) & (left_keys == keys[right][:, None, :])).any(
            axis=(1, 2)
        )
        left, right = left[keep_mask], right[keep_mask]
    return left, right


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each node's component, using hooking and pointer jumping."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots

"""Geometry for the subspace pigeonhole similarity join over vectors of equal dimension.

Unit vectors with cosine similarity c have squared distance 2 - 2c. A rotation preserves that distance and spreads
it across the coordinates. If the distance is within a threshold, then in at least one block of coordinates it is
within that block's proportional share of the threshold. The per-block range joins therefore find every pair.

Vectors within half the maximum angle of a common centroid all match each other. Large groups of near-duplicates are
detected as such *cliques*, which avoids enumerating their pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np

NO_CLIQUE = -1

# Distances between quantized points have no rounding error, so all tasks agree on which block emits a pair.
_QUANTIZATION_STEP = 2.0**-20
_MAX_PAIRS_PER_BATCH = 1 << 18
_MAX_VALUES_PER_BATCH = 1 << 16
_MAX_POINTS_PER_BOX = 128
_SAMPLES_PER_LEAF = 8
_CLIQUE_SAMPLE_SIZE = 2048
_SAMPLES_PER_CLIQUE = 8


class SubspaceIndex:
    """A random rotation split into coordinate blocks, each with a k-d tree whose leaves partition the range join."""

    def __init__(
        self,
        sample: np.ndarray,
        min_leaves: float,
        min_cosine: float,
        block_dims: int,
        seed: int,
    ):
        """Build the trees by median splits of ``sample``, with at least ``min_leaves`` leaves if it has enough rows."""
        n_dims = sample.shape[1]
        self._min_cosine = min_cosine
        self._signs = np.random.default_rng(seed).choice([-1.0, 1.0], (2, n_dims))
        self._blocks = np.array_split(np.arange(n_dims), -(-n_dims // block_dims))
        radius_per_axis = (
            math.sqrt((2 - 2 * min_cosine) / n_dims) + 2 * _QUANTIZATION_STEP
        )
        self._budgets = [len(block) * radius_per_axis**2 for block in self._blocks]
        self._centres = self._dense_spots(
            sample[:: len(sample) // _CLIQUE_SAMPLE_SIZE + 1]
        )
        sample = sample[self.cliques(sample) == NO_CLIQUE]
        self._depth = math.ceil(
            math.log2(max(1, min(min_leaves, len(sample) // _SAMPLES_PER_LEAF)))
        )
        rotated = self._rotate(sample)
        self._cuts = [self._medians(rotated[:, block]) for block in self._blocks]

    def cliques(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's clique id, or ``NO_CLIQUE``. A margin prevents false positives from rounding."""
        if not len(self._centres):
            return np.full(len(vectors), NO_CLIQUE)
        similarities = _cosine_similarities(vectors, self._centres)
        in_clique = (
            similarities.max(axis=1) > math.sqrt((1 + self._min_cosine) / 2) + 1e-9
        )
        return np.where(in_clique, similarities.argmax(axis=1), NO_CLIQUE)

    def cells(
        self, vectors: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield, per block, its index, row indices, the leaves to probe, and whether each is the row's home leaf.

        A row probes its home leaf (the one containing it) and every later leaf within its search radius, so each
        pair is compared in only one leaf.
        """
        rotated = self._rotate(vectors)
        for block_idx, (block, splits, max_sq_dist) in enumerate(
            zip(self._blocks, self._cuts, self._budgets, strict=True)
        ):
            rows = np.arange(len(vectors))
            nodes = np.ones(len(vectors), np.int32)
            axis_sq_dists = np.zeros((len(vectors), len(block)))
            for level in range(self._depth):
                axis = level % len(block)
                signed_dists = rotated[rows, block[axis]] - splits[nodes]
                nodes = 2 * nodes + (signed_dists >= 0)
                sibling_sq_dists = axis_sq_dists.copy()
                sibling_sq_dists[:, axis] = np.maximum(
                    axis_sq_dists[:, axis], signed_dists**2
                )
                crosses_split = sibling_sq_dists.sum(axis=1) <= max_sq_dist
                rows = np.append(rows, rows[crosses_split])
                nodes = np.append(nodes, nodes[crosses_split] ^ 1)
                axis_sq_dists = np.concatenate(
                    [axis_sq_dists, sibling_sq_dists[crosses_split]]
                )
            home_leaves = nodes[rows]
            should_probe = nodes >= home_leaves
            yield block_idx, rows[should_probe], nodes[should_probe], (
                nodes == home_leaves
            )[should_probe]

    def links(
        self,
        block_idx: int,
        vectors: np.ndarray,
        clique_ids: np.ndarray,
        probe_rows: np.ndarray,
        build_rows: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the (probe, build) pairs that meet the cosine threshold and are in range in this block but no earlier one.

        Rows are indices into ``vectors`` and ``clique_ids``. Members of the same clique are never compared.
        """
        # float32 represents every quantized value exactly.
        rotated = np.empty(vectors.shape, np.float32)
        batch_size = _MAX_VALUES_PER_BATCH // vectors.shape[1] + 1
        for start in range(0, len(vectors), batch_size):
            rotated[start : start + batch_size] = self._rotate(
                vectors[start : start + batch_size]
            )
        points = rotated[:, self._blocks[block_idx]]
        row_groups = _iter_cross_clique_groups(clique_ids, probe_rows, build_rows)
        candidates = chain.from_iterable(
            range_join(points, *join_sides, self._budgets[block_idx])
            for join_sides in row_groups
        )
        for left, right, is_match in candidates:
            is_match &= (
                _cosine_similarities(vectors[left], vectors[right]) >= self._min_cosine
            )
            left, right, is_match = _drop_empty_rows_and_columns(left, right, is_match)
            for block, max_sq_dist in zip(
                self._blocks[:block_idx], self._budgets[:block_idx], strict=True
            ):
                if is_match.any():
                    is_match &= (
                        _to_distance_rows(rotated[left][:, block])
                        @ _to_distance_columns(rotated[right][:, block])
                        > max_sq_dist
                    )
            if is_match.any():
                row, column = np.nonzero(is_match)
                yield left[row], right[column]

    def _dense_spots(self, sample: np.ndarray) -> np.ndarray:
        """Greedily cluster the sample around the vectors with the most matches and return centroids, largest first."""
        adjacency = _cosine_similarities(sample, sample) >= max(self._min_cosine, 0)
        centroids = [sample[:0]]
        while (degrees := adjacency.sum(axis=1)).max(initial=0) >= _SAMPLES_PER_CLIQUE:
            cluster = np.flatnonzero(adjacency[degrees.argmax()])
            centroids.append(_l2_normalize(sample[cluster]).mean(axis=0, keepdims=True))
            adjacency[cluster] = adjacency[:, cluster] = False
        return np.concatenate(centroids)

    def _rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize, apply two rounds of random sign flips and the (orthogonal) Hartley transform, then quantize."""
        rotated = _l2_normalize(vectors)
        for signs in self._signs:
            spectrum = np.fft.fft(rotated * signs, norm="ortho")
            rotated = spectrum.real - spectrum.imag
        return np.round(rotated / _QUANTIZATION_STEP) * _QUANTIZATION_STEP

    def _medians(self, points: np.ndarray) -> np.ndarray:
        """Return the split value of each internal k-d tree node, where node n has children 2n and 2n + 1."""
        splits, groups = [0.0], [points]
        for level in range(self._depth):
            axis, child_groups = level % points.shape[1], []
            for group in groups:
                sorted_points = group[np.argsort(group[:, axis])]
                splits.append(sorted_points[len(group) // 2, axis])
                child_groups += np.split(sorted_points, [len(group) // 2])
            groups = child_groups
        return np.array(splits)


def range_join(
    points: np.ndarray,
    probe_rows: np.ndarray,
    build_rows: np.ndarray,
    max_sq_dist: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield all (probe, build) pairs within squared distance ``max_sq_dist``, as indices into ``points``.

    Each size-bounded batch holds probe rows, build rows, and a boolean matrix marking the pairs that are in range.
    """
    distance_rows = _to_distance_rows(points)
    for nearby_rows, box_rows in _partition_into_boxes(
        np.ascontiguousarray(points.T, np.float64), probe_rows, build_rows, max_sq_dist
    ):
        distance_columns = _to_distance_columns(points[box_rows])
        batch_size = _MAX_PAIRS_PER_BATCH // len(box_rows)
        for start in range(0, len(nearby_rows), batch_size):
            probe_batch = nearby_rows[start : start + batch_size]
            if (
                in_range := distance_rows.take(probe_batch, axis=0) @ distance_columns
                <= max_sq_dist
            ).any():
                yield _drop_empty_rows_and_columns(probe_batch, box_rows, in_range)


def _iter_cross_clique_groups(
    clique_ids: np.ndarray, probe_rows: np.ndarray, build_rows: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each clique's build rows with the probe rows outside it, and ``NO_CLIQUE`` build rows with all probe rows."""
    for clique_id in np.unique(clique_ids[build_rows]):
        yield probe_rows[
            (clique_ids[probe_rows] != clique_id) | (clique_id == NO_CLIQUE)
        ], build_rows[clique_ids[build_rows] == clique_id]


def _partition_into_boxes(
    coords_by_axis: np.ndarray,
    probe_rows: np.ndarray,
    build_rows: np.ndarray,
    max_sq_dist: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bisect the build rows along successive axes and yield each small bounding box with the probe rows in range.

    Squared distances to a box are updated incrementally from its parent, which differs along only one axis.
    """
    stack = [(probe_rows, np.zeros(len(probe_rows)), build_rows, {}, 0)]
    while stack:
        nearby_rows, sq_dists, box_rows, bounds, axis = stack.pop()
        if not len(nearby_rows) or not len(box_rows):
            continue
        if len(box_rows) <= _MAX_POINTS_PER_BOX:
            yield nearby_rows, box_rows
            continue
        coords = coords_by_axis[axis]
        probe_coords = coords[nearby_rows]
        off_axis_sq_dists = (
            sq_dists
            - (probe_coords - probe_coords.clip(*bounds.get(axis, (-np.inf, np.inf))))
            ** 2
        )
        for child_rows in np.split(
            box_rows[np.argpartition(coords[box_rows], len(box_rows) // 2)],
            [len(box_rows) // 2],
        ):
            extent = coords[child_rows].min(), coords[child_rows].max()
            child_sq_dists = (
                off_axis_sq_dists + (probe_coords - probe_coords.clip(*extent)) ** 2
            )
            in_range = np.flatnonzero(child_sq_dists <= max_sq_dist)
            stack.append(
                (
                    nearby_rows[in_range],
                    child_sq_dists[in_range],
                    child_rows,
                    bounds | {axis: extent},
                    (axis + 1) % len(coords_by_axis),
                )
            )


def _to_distance_rows(points: np.ndarray) -> np.ndarray:
    """Build the matrix whose product with :func:`_to_distance_columns` gives all pairwise squared distances."""
    points = points.astype(np.float64)
    return np.ascontiguousarray(
        np.column_stack([-2 * points, (points**2).sum(axis=1), np.ones(len(points))])
    )


def _to_distance_columns(points: np.ndarray) -> np.ndarray:
    points = points.astype(np.float64)
    return np.vstack([points.T, np.ones(len(points)), (points**2).sum(axis=1)])


def _drop_empty_rows_and_columns(
    left: np.ndarray, right: np.ndarray, is_match: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop the rows and columns with no matches from the match matrix and its index arrays."""
    row_mask = is_match.any(axis=1)
    is_match = is_match[row_mask]
    column_mask = is_match.any(axis=0)
    return left[row_mask], right[column_mask], is_match[:, column_mask]


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale exactly by a power of two, so that squaring neither overflows nor underflows."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = _rescale_vectors(left)
    right = _rescale_vectors(right)
    return (
        left
        @ right.T
        / np.sqrt(np.outer((left**2).sum(axis=1), (right**2).sum(axis=1)))
    )

"""Vantage-point tree (Yianilos, 1993) for batched k-nearest-neighbour search over one shard of vectors.

Uses angular distance, which satisfies the triangle inequality and decreases as cosine similarity increases. The
tree is stored implicitly as a row order and a radius per row: each subtree is a range that starts with its vantage
point, followed by the nearer half of the remaining rows (within the radius) and then the farther half.
"""

import numpy as np

LEAF_SIZE = 32

# Well above the rounding error of a matrix product, so rounding never drops an exact tie.
_TOLERANCE = 1e-6
_SENTINEL_ID = np.iinfo(np.int64).max


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors and their norms, scaled by powers of two to avoid overflow without changing cosines."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled, np.sqrt((scaled * scaled).sum(axis=1))


def _cosine_to_angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


def _split_index(low: int, high: int) -> int:
    return (low + 1 + high) // 2


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the tree's row order and the radius at each position. Vantage points are chosen far from the parent's."""
    scaled, norms = _rescale_vectors(vectors)
    unit_vectors = scaled / norms[:, None]
    order = np.arange(len(unit_vectors))
    radii = np.zeros(len(unit_vectors))
    stack = [(0, len(unit_vectors))]
    while stack:
        low, high = stack.pop()
        if high - low > LEAF_SIZE:
            order[[low, high - 1]] = order[[high - 1, low]]
            descendants = order[low + 1 : high]
            middle = _split_index(low, high)
            distances = _cosine_to_angle(
                unit_vectors[descendants] @ unit_vectors[order[low]]
            )
            by_distance = np.argsort(distances, kind="stable")
            descendants[:], radii[low] = (
                descendants[by_distance],
                distances[by_distance[middle - low - 1]],
            )
            stack += [(low + 1, middle), (middle, high)]
    return order, radii


class TreeSearch:
    """Top-`k` search per query over a shard in tree order, ranked by descending cosine and then ascending id."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        radii: np.ndarray,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
    ):
        self._ids = ids
        self._radii = radii
        self._query_ids = query_ids
        self._vectors, self._lengths = _rescale_vectors(vectors)
        self._queries, self._query_lengths = _rescale_vectors(queries)
        self._home = np.full(len(queries), -1)
        self.best_scores = np.full((len(queries), k), -np.inf)
        self.best_ids = np.full((len(queries), k), _SENTINEL_ID)
        self.n_compared = 0

    def run(self, relaxation: float) -> None:
        """Search the tree, pruning subtrees that cannot beat the current k-th distance by a factor of `relaxation`."""
        query_idx = np.arange(len(self._queries))
        self._descend(0, len(self._ids), query_idx)
        self._explore(
            0, len(self._ids), query_idx, np.zeros(len(query_idx)), relaxation
        )

    def _descend(self, low: int, high: int, query_idx: np.ndarray) -> None:
        """Search the leaf that each query falls into to get an initial pruning bound."""
        if high - low <= LEAF_SIZE:
            self._home[query_idx] = low
            self._offer(low, high, query_idx)
        elif len(query_idx):
            is_inside = (
                _cosine_to_angle(self._cosines(low, low + 1, query_idx)[:, 0])
                < self._radii[low]
            )
            self._descend(low + 1, _split_index(low, high), query_idx[is_inside])
            self._descend(_split_index(low, high), high, query_idx[~is_inside])

    def _explore(
        self,
        low: int,
        high: int,
        query_idx: np.ndarray,
        lower_bound: np.ndarray,
        relaxation: float,
    ) -> None:
        """Search a subtree. `lower_bound` is each query's minimum distance to its rows, by the triangle inequality."""
        kth_score = self.best_scores[query_idx, -1]
        can_improve = np.isinf(kth_score) | (
            relaxation * (lower_bound - _TOLERANCE) <= _cosine_to_angle(kth_score)
        )
        query_idx = query_idx[can_improve]
        lower_bound = lower_bound[can_improve]
        if high - low <= LEAF_SIZE:
            self._offer(low, high, query_idx[self._home[query_idx] != low])
        elif len(query_idx):
            margin = (
                _cosine_to_angle(self._offer(low, low + 1, query_idx)[:, 0])
                - self._radii[low]
            )
            self._explore(
                low + 1,
                _split_index(low, high),
                query_idx,
                np.maximum(lower_bound, margin),
                relaxation,
            )
            self._explore(
                _split_index(low, high),
                high,
                query_idx,
                np.maximum(lower_bound, -margin),
                relaxation,
            )

    def _cosines(self, low: int, high: int, query_idx: np.ndarray) -> np.ndarray:
        self.n_compared += len(query_idx) * (high - low)
        dot_products = self._queries[query_idx] @ self._vectors[low:high].T
        return dot_products / np.outer(
            self._query_lengths[query_idx], self._lengths[low:high]
        )

    def _offer(self, low: int, high: int, query_idx: np.ndarray) -> np.ndarray:
        """Merge a range of rows into each query's top-k results, and return their cosine similarities."""
        cosines = self._cosines(low, high, query_idx)
        is_not_self = self._ids[low:high] != self._query_ids[query_idx, None]
        is_candidate = is_not_self & (
            cosines >= self.best_scores[query_idx, -1:] - _TOLERANCE
        )
        has_candidate = is_candidate.any(axis=1)
        query_idx = query_idx[has_candidate]
        is_candidate = is_candidate[has_candidate]

        # Matrix product rounding varies by row. Rescore each pair so that identical vectors tie exactly.
        query_offsets, row_offsets = np.nonzero(is_candidate)
        pair_queries = query_idx[query_offsets]
        pair_rows = low + row_offsets
        scores = np.full(is_candidate.shape, -np.inf)
        dot_products = (self._queries[pair_queries] * self._vectors[pair_rows]).sum(
            axis=1
        )
        scores[is_candidate] = dot_products / (
            self._query_lengths[pair_queries] * self._lengths[pair_rows]
        )

        scores = np.hstack([self.best_scores[query_idx], scores])
        ids = np.hstack(
            [
                self.best_ids[query_idx],
                np.where(is_candidate, self._ids[low:high], _SENTINEL_ID),
            ]
        )
        top_k = np.lexsort((ids, -scores))[:, : self.best_ids.shape[1]]
        self.best_scores[query_idx] = np.take_along_axis(scores, top_k, axis=1)
        self.best_ids[query_idx] = np.take_along_axis(ids, top_k, axis=1)
        return cosines

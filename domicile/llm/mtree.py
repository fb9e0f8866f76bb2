"""An M-tree (Ciaccia, Patella and Zezula, 1997) for exact maximum inner product search.

The inner product is not a metric, so the problem is reduced to nearest neighbour search by adding
one coordinate. It pads every stored vector to the maximum norm M and is 0 for queries. The squared
distance is then |q|^2 + M^2 - 2 * dot(q, x), so the nearest vectors have the highest scores. Scores
are exact integers. Distances are floats and are used only for pruning, with a margin for rounding
error.
"""

import io
from dataclasses import dataclass

import numpy as np

PAGE_ENTRIES = 32

_PRUNING_MARGIN = 1e-6
_NO_ENTRY = -1


@dataclass(frozen=True)
class MTree:
    """An array-backed M-tree, with vectors sorted by ID and one page per row, root first.

    Each entry holds an object index and its distance `to_parent` from the page's routing object.
    Entries in internal pages also hold a child page and a covering radius for that subtree.
    """

    ids: np.ndarray
    vectors: np.ndarray
    objects: np.ndarray
    to_parent: np.ndarray
    children: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> "MTree":
        """Bulk-load a tree with fully packed pages, regardless of ties between vectors."""
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        squared_norms = _squared_norms(vectors)
        points = np.column_stack(
            [vectors, np.sqrt(squared_norms.max() - squared_norms)]
        )
        pages = []

        def compute_distances(indices: np.ndarray, point: np.ndarray) -> np.ndarray:
            return np.sqrt(_squared_norms(points[indices] - point))

        def add_page(indices: np.ndarray, parent: int | None) -> int:
            page = np.full((4, PAGE_ENTRIES), [[_NO_ENTRY], [0], [_NO_ENTRY], [0.0]])
            page_idx = len(pages)
            pages.append(page)
            entries = indices
            if len(indices) > PAGE_ENTRIES:
                entries = []
                for slot, cluster in enumerate(_split_into_clusters(points, indices)):
                    routing_idx = cluster[
                        compute_distances(
                            cluster, points[cluster].mean(axis=0)
                        ).argmin()
                    ]
                    page[2:, slot] = (
                        add_page(cluster, routing_idx),
                        compute_distances(cluster, points[routing_idx]).max(),
                    )
                    entries.append(routing_idx)
            page[0, : len(entries)] = entries
            if parent is not None:
                page[1, : len(entries)] = compute_distances(entries, points[parent])
            return page_idx

        add_page(np.arange(len(ids)), None)
        objects, to_parent, children, radii = np.stack(pages, axis=1)
        return cls(
            ids, vectors, np.int32(objects), to_parent, np.int32(children), radii
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "MTree":
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()


class BestFirstSearch:
    """Best-first search for each query's top `k` scores, excluding objects with the query's ID.

    Each query has a priority queue, stored as a row of lower bounds on its distance to each page.
    In each iteration, every active query expands the page with the lowest bound. A query finishes
    when that bound exceeds the distance to its k-th best match. Ties go to the smaller ID.
    """

    def __init__(
        self, tree: MTree, ids: np.ndarray, queries: np.ndarray, k: int
    ) -> None:
        self.tree = tree
        self.ids = ids
        self.queries = queries
        self.best = np.full((len(ids), k), _NO_ENTRY)
        self.scores = np.full((len(ids), k), -np.iinfo(np.int64).max)
        self.computed = 0

        self._squares = _squared_norms(queries) + _squared_norms(tree.vectors).max()
        self._reach = np.full(len(ids), np.finfo(float).max)
        self._queue = np.full((len(ids), len(tree.objects)), np.inf)
        self._to_router = np.zeros_like(self._queue)
        self._queue[:, 0] = 0
        active = np.arange(len(ids))
        while len(active):
            pages = self._queue[active].argmin(axis=1)
            within_radius = self._queue[active, pages] <= self._reach[active]
            active = active[within_radius]
            self._open(active, pages[within_radius])

    def _open(self, active: np.ndarray, pages: np.ndarray) -> None:
        tree = self.tree
        self._queue[active, pages] = np.inf
        # Prune with the triangle inequality: stored distances give each entry a lower bound
        # without computing its actual distance.
        lower_bounds = np.abs(
            self._to_router[active, pages, None] - tree.to_parent[pages]
        )
        is_candidate = lower_bounds - tree.radii[pages] <= self._reach[active, None]
        row, slot = np.nonzero(is_candidate & (tree.objects[pages] != _NO_ENTRY))
        query_idx, page_idx = active[row], pages[row]
        object_idx = tree.objects[page_idx, slot]
        child_idx = tree.children[page_idx, slot]

        scores = np.einsum(
            "ij,ij->i",
            self.queries[query_idx],
            tree.vectors[object_idx],
            dtype=np.int64,
        )
        distances = self._distances(query_idx, scores)
        self.computed += len(scores)

        is_internal = child_idx != _NO_ENTRY
        self._queue[query_idx[is_internal], child_idx[is_internal]] = (
            distances - tree.radii[page_idx, slot]
        )[is_internal]
        self._to_router[query_idx[is_internal], child_idx[is_internal]] = distances[
            is_internal
        ]
        hits = (
            ~is_internal
            & (distances <= self._reach[query_idx])
            & (tree.ids[object_idx] != self.ids[query_idx])
        )
        self._admit(query_idx[hits], slot[hits], object_idx[hits], scores[hits])

    def _admit(
        self,
        query_idx: np.ndarray,
        slot: np.ndarray,
        object_idx: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        """Merge candidates into each query's top-k results and tighten its search radius."""
        updated_queries, row = np.unique(query_idx, return_inverse=True)
        k = self.best.shape[1]
        pad_width = ((0, 0), (PAGE_ENTRIES, 0))
        all_objects = np.pad(
            self.best[updated_queries], pad_width, constant_values=_NO_ENTRY
        )
        all_scores = np.pad(
            self.scores[updated_queries],
            pad_width,
            constant_values=-np.iinfo(np.int64).max,
        )
        all_objects[row, slot], all_scores[row, slot] = object_idx, scores
        top_k = np.lexsort((all_objects, -all_scores))[:, :k]
        self.best[updated_queries] = np.take_along_axis(all_objects, top_k, axis=1)
        self.scores[updated_queries] = np.take_along_axis(all_scores, top_k, axis=1)
        filled_queries = updated_queries[self.best[updated_queries, -1] != _NO_ENTRY]
        margin = _PRUNING_MARGIN * np.sqrt(self._squares[filled_queries])
        self._reach[filled_queries] = (
            self._distances(filled_queries, self.scores[filled_queries, -1]) + margin
        )

    def _distances(self, query_idx: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self._squares[query_idx] - 2.0 * scores, 0))


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors, dtype=float)


def _split_into_clusters(points: np.ndarray, indices: np.ndarray) -> list[np.ndarray]:
    """Bisect the selected points along their widest spread until each cluster fits one subtree."""
    capacity = PAGE_ENTRIES
    while capacity * PAGE_ENTRIES < len(indices):
        capacity *= PAGE_ENTRIES
    stack, clusters = [indices], []
    while stack:
        cluster = stack.pop()
        if len(cluster) <= capacity:
            clusters.append(cluster)
            continue
        cluster_points = points[cluster]
        pivot_a = cluster_points[
            _squared_norms(cluster_points - cluster_points[0]).argmax()
        ]
        pivot_b = cluster_points[_squared_norms(cluster_points - pivot_a).argmax()]
        split_idx = -(-len(cluster) // capacity) // 2 * capacity
        stack += np.split(
            cluster[np.argsort(cluster_points @ (pivot_a - pivot_b), kind="stable")],
            [split_idx],
        )
    return clusters

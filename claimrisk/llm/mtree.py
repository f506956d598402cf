"""An M-tree (Ciaccia, Patella and Zezula, 1997) over one shard of vectors, with best-first search.

The inner product is not a metric, so maximum inner product search is reduced to nearest-neighbour search. Vectors are
divided by the largest norm, then given one extra component that brings each to unit norm. Queries are normalized and
get 0 in that component. The largest inner product is then the smallest Euclidean distance, and the triangle
inequality applies. Distances are only used for pruning; results are ranked by the original inner products.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

from claimrisk.llm.arrays import run_offsets
from claimrisk.llm.residues import SCORE_LIMIT, exact_inner_products
from claimrisk.llm.vectors import TOLERANCE, row_norms

NO_CHILD = -1
FANOUT = 16


class TopK:
    """The running top ``k`` entries for each query, by descending score; ties go to the lower entry index.

    Empty slots hold the ``free`` sentinel and the query's minimum score, which an entry must reach to fill them.
    """

    def __init__(self, min_scores: np.ndarray, k: int, sentinel: int) -> None:
        self.free = sentinel
        self.entries = np.full((len(min_scores), k), sentinel)
        self.scores = np.repeat(min_scores[:, None], k, axis=1)
        self.computed = 0

    def offer(
        self,
        queries: np.ndarray,
        entries: np.ndarray,
        scores: np.ndarray,
        mask: np.ndarray,
    ) -> None:
        """Merge the elements of the ``scores`` matrix selected by ``mask`` into the top ``k``."""
        kth_score = self.scores[queries, -1:]
        kth_entry = self.entries[queries, -1:]
        row, column = np.nonzero(
            mask
            & ((scores > kth_score) | (scores == kth_score) & (entries < kth_entry))
        )
        updated_queries = np.unique(queries[row])
        k = self.entries.shape[1]
        all_queries = np.concatenate([np.repeat(updated_queries, k), queries[row]])
        all_entries = np.concatenate(
            [self.entries[updated_queries].ravel(), entries[column]]
        )
        all_scores = np.concatenate(
            [self.scores[updated_queries].ravel(), scores[row, column]]
        )
        order = np.lexsort((all_entries, -all_scores, all_queries))
        top_indices = order[
            np.searchsorted(all_queries[order], updated_queries)[:, None] + np.arange(k)
        ]
        self.entries[updated_queries], self.scores[updated_queries] = (
            all_entries[top_indices],
            all_scores[top_indices],
        )


@dataclass(frozen=True)
class MTree:
    """The entries of all pages, sorted by ``vec_id``. The layout is columnar, so a tree can be stored as a table.

    Each entry stores its distance to its page's routing vector. An entry in an inner page also points to a ``child``
    page and covers that subtree within ``radius``. Page 0 holds the single root entry, which covers the whole shard.
    """

    vec_id: np.ndarray
    vector: np.ndarray
    page: np.ndarray
    child: np.ndarray
    radius: np.ndarray
    parent_distance: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, page_rows: int, fanout: int = FANOUT
    ) -> MTree:
        """Bulk-load a tree with up to ``page_rows`` entries in a leaf and ``fanout`` in an inner page."""
        points, _ = _project_to_unit_sphere(vectors)
        pages = [(np.arange(len(ids)), np.linalg.norm(points - points[0], axis=1))]
        entries = [([0], 0, 1, pages[0][1].max(), 0.0)]
        for page_id, (rows, parent_distances) in enumerate(pages, 1):
            if len(rows) <= page_rows:
                entries.append((rows, page_id, NO_CHILD, 0.0, parent_distances))
                continue
            for router, members, distances in _partition_points(
                points[rows], min(fanout, -(-len(rows) // page_rows) + 1)
            ):
                pages.append((rows[members], distances))
                entries.append(
                    (
                        [rows[router]],
                        page_id,
                        len(pages),
                        distances.max(),
                        parent_distances[router],
                    )
                )
        rows, *columns = map(
            np.concatenate, zip(*(np.broadcast_arrays(*entry) for entry in entries))
        )
        order = np.argsort(ids[rows], kind="stable")
        return cls(
            ids[rows[order]],
            vectors[rows[order]],
            *(column[order] for column in columns),
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> TopK:
        """Return each query's top ``k`` inner products that reach its minimum score, excluding vectors with its id.

        Scores have the dtype of ``min_scores``, and are exact for longs. All queries share one priority queue of
        pages, each paired with the queries that have not pruned it, so one matrix product scores a page for many.
        """
        top_k = TopK(min_scores, k, len(self.page))
        is_exact = min_scores.dtype.kind == "i"
        page_order = np.argsort(self.page, kind="stable")
        pages = np.split(page_order, run_offsets(self.page[page_order])[1:-1])
        (points, scale), norms = _project_to_unit_sphere(self.vector), row_norms(
            queries
        )
        safe_norms = np.where(norms > 0, norms, 1)
        unit_queries = queries / safe_norms[:, None]
        sq_norm_sums = 1.0 + (norms > 0)

        def compute_distances(active: np.ndarray, entries: np.ndarray) -> np.ndarray:
            return np.sqrt(
                np.maximum(
                    sq_norm_sums[active, None]
                    - 2 * unit_queries[active] @ points[entries, :-1].T,
                    0,
                )
            )

        def compute_search_radii(active: np.ndarray) -> np.ndarray:
            kth_scores = top_k.scores[active, -1]
            cosines = np.where(
                kth_scores > -SCORE_LIMIT,
                kth_scores / scale / safe_norms[active],
                -np.inf,
            )
            return (
                np.sqrt(np.maximum(sq_norm_sums[active] - 2 * cosines, 0)) + TOLERANCE
            )

        def compute_scores(active: np.ndarray, entries: np.ndarray) -> np.ndarray:
            # Doubles represent integers exactly up to this magnitude.
            if is_exact and norms[active].max(initial=0) * scale >= 2**52:
                return exact_inner_products(queries[active], self.vector[entries])
            return (queries[active] @ self.vector[entries].T).astype(min_scores.dtype)

        all_queries, tiebreaker, (root,) = np.arange(len(queries)), count(), pages[0]
        queue = [
            (
                0.0,
                next(tiebreaker),
                root,
                all_queries,
                compute_distances(all_queries, pages[0])[:, 0],
            )
        ]
        while queue:
            *_, router, active, router_distances = heapq.heappop(queue)
            entries, search_radii = pages[self.child[router]], compute_search_radii(
                active
            )
            # The stored parent distances give lower bounds, so entries are pruned before their distances are computed.
            lower_bounds = (
                np.abs(router_distances[:, None] - self.parent_distance[entries])
                - self.radius[entries]
            )
            is_candidate = (lower_bounds <= search_radii[:, None]) & (
                router_distances - self.radius[router] <= search_radii
            )[:, None]
            has_candidates, entries = (
                is_candidate.any(axis=1),
                entries[is_candidate.any(axis=0)],
            )
            active, search_radii = active[has_candidates], search_radii[has_candidates]
            top_k.computed += len(active) * len(entries)
            if (self.child[entries] == NO_CHILD).all():
                top_k.offer(
                    active,
                    entries,
                    compute_scores(active, entries),
                    query_ids[active, None] != self.vec_id[entries],
                )
                continue
            distance_matrix = compute_distances(active, entries)
            nearest = distance_matrix.argmin(axis=1)
            for column, (entry, distances) in enumerate(
                zip(entries, distance_matrix.T)
            ):
                child_bounds = distances - self.radius[entry]
                # Enqueue each query's nearest child separately so it is visited sooner and shrinks the search radius.
                for mask in (child_bounds <= search_radii) & [
                    nearest == column,
                    nearest != column,
                ]:
                    if mask.any():
                        heapq.heappush(
                            queue,
                            (
                                child_bounds[mask].mean(),
                                next(tiebreaker),
                                entry,
                                active[mask],
                                distances[mask],
                            ),
                        )
        return top_k


def _project_to_unit_sphere(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the vectors scaled and extended by one component to unit norm, and the scale they were divided by."""
    norms = row_norms(vectors)
    scale = float(norms.max()) or 1.0
    return np.column_stack([vectors / scale, np.sqrt(1 - (norms / scale) ** 2)]), scale


def _partition_points(
    points: np.ndarray, fanout: int
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Split points into at most ``fanout`` partitions, each as (router index, member mask, distances to the router)."""
    routers = np.arange(fanout) * len(points) // fanout
    similarities = points @ points[routers].T
    assignments = similarities.argmax(axis=1)
    if np.bincount(assignments).max() > 0.9 * len(points):
        # Duplicates all map to the same router. Fall back to an even split to keep the tree shallow.
        assignments[np.argsort(-similarities[:, 0], kind="stable")] = (
            np.arange(len(points)) * fanout // len(points)
        )
    distances = np.linalg.norm(points - points[routers[assignments]], axis=1)
    return [
        (
            routers[partition],
            assignments == partition,
            distances[assignments == partition],
        )
        for partition in np.unique(assignments)
    ]

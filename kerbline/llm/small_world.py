"""A hierarchical navigable small world (HNSW) index for one shard (Malkov and Yashunin, 2018).

Inserts and searches are batched so that every step is vectorized. Points must be in random order,
because each layer simply holds the first ``1 / degree`` of the points in the layer below.
"""

from functools import cached_property

import numpy as np

from kerbline.llm.texts import lengths_to_offsets, concat_ranges, find_run_offsets

_INSERT_BATCH_SIZE = 128
# Limit how many points or edges are processed at once, regardless of cluster size.
_PRUNE_BLOCK, _SPREAD_BLOCK = 256, 1024


class SmallWorld:
    """An HNSW graph over unit vectors, with ``layers`` ordered from top to bottom.

    Each layer is a fixed-width adjacency list whose rows are padded with self-loops.
    """

    def __init__(self, points: np.ndarray, layers: list[np.ndarray]) -> None:
        self.points = points.astype(np.float32)
        self.layers = layers

    @classmethod
    def build(cls, points: np.ndarray, degree: int, beam: int) -> "SmallWorld":
        """Build the graph, using beam search to link each point to ``degree`` diverse neighbours."""
        sizes = [len(points)]
        while sizes[-1] > degree:
            sizes.append(sizes[-1] // degree)
        graph = cls(points, [])
        upper_layer = np.zeros((1, 2 * degree), np.int32)
        for size in reversed(sizes):
            layer = np.arange(size, dtype=np.int32)[:, None].repeat(2 * degree, axis=1)
            layer[: len(upper_layer)], inserted = upper_layer, len(upper_layer)
            while inserted < size:
                batch = np.arange(
                    inserted, min(2 * inserted, inserted + _INSERT_BATCH_SIZE, size)
                )
                graph._insert(layer, batch, degree, beam)
                inserted += len(batch)
            graph.layers.append(upper_layer := layer)
        return graph

    def near(
        self,
        queries: np.ndarray,
        threshold: float,
        beam: int,
        query_nodes: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return a query-by-point mask of matches with a cosine of about ``threshold`` or more.

        Beam search finds the initial matches, which are then expanded along graph edges, so the
        number of results is unbounded. For queries already in the graph, ``query_nodes`` adds their
        own nodes as entry points. The search is exhaustive if ``beam`` covers the whole graph.
        """
        queries = queries.astype(np.float32)
        if beam >= len(self.points):
            return queries @ self.points.T >= threshold
        entry_points = self._descend(queries, self.layers[:-1])
        if query_nodes is not None:
            entry_points = np.column_stack([entry_points, query_nodes])
        nodes, scores = self._search(self.layers[-1], queries, entry_points, beam)
        rows, cols = np.nonzero(scores >= threshold)
        return self._spread(queries, rows, nodes[rows, cols], threshold)

    def _descend(self, queries: np.ndarray, layers: list[np.ndarray]) -> np.ndarray:
        entry_points = np.zeros((len(queries), 1), np.int32)
        for layer in layers:
            entry_points = self._search(layer, queries, entry_points, 1)[0]
        return entry_points

    def _search(
        self, layer: np.ndarray, queries: np.ndarray, candidates: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's nearest nodes and cosine similarities using best-first search."""
        visited = np.zeros((len(queries), len(layer)), bool)
        nodes = candidates[:, :1].repeat(beam, axis=1)
        scores = np.full(nodes.shape, -np.inf, np.float32)
        unexpanded = np.zeros(nodes.shape, bool)
        rows = np.arange(len(queries))
        while len(rows):
            unvisited = ~visited[rows[:, None], candidates]
            visited[rows[:, None], candidates] = True
            cosines = np.where(
                unvisited, self._cosines(candidates, queries[rows]), -np.inf
            )
            all_scores = np.hstack([scores[rows], cosines])
            top_k = (
                np.arange(len(rows))[:, None],
                all_scores.argpartition(-beam, axis=1)[:, -beam:],
            )
            scores[rows] = all_scores[top_k]
            nodes[rows] = np.hstack([nodes[rows], candidates])[top_k]
            unexpanded[rows] = np.hstack([unexpanded[rows], unvisited])[top_k]
            rows = rows[unexpanded[rows].any(axis=1)]
            selected = np.where(unexpanded[rows], scores[rows], -np.inf).argmax(axis=1)
            unexpanded[rows, selected] = False
            candidates = layer[nodes[rows, selected]]
        return nodes, scores

    def _spread(
        self, queries: np.ndarray, rows: np.ndarray, nodes: np.ndarray, threshold: float
    ) -> np.ndarray:
        offsets, targets = self._both_ways
        matches = np.zeros((len(queries), len(self.points)), bool)
        matches[rows, nodes] = True
        visited, pending = matches.copy(), [(rows, nodes)]
        while pending:
            rows, nodes = pending.pop()
            if len(rows) > _SPREAD_BLOCK:
                pending.append((rows[_SPREAD_BLOCK:], nodes[_SPREAD_BLOCK:]))
                rows = rows[:_SPREAD_BLOCK]
                nodes = nodes[:_SPREAD_BLOCK]
            degrees = offsets[nodes + 1] - offsets[nodes]
            neighbours = targets[concat_ranges(offsets[nodes], degrees)]
            flat_idx = rows.repeat(degrees) * len(self.points) + neighbours
            rows, nodes = np.divmod(
                np.unique(flat_idx[~visited.ravel()[flat_idx]]), len(self.points)
            )
            visited[rows, nodes] = True
            is_match = (
                np.einsum("ij,ij->i", queries[rows], self.points[nodes]) >= threshold
            )
            if is_match.any():
                matches[rows[is_match], nodes[is_match]] = True
                pending.append((rows[is_match], nodes[is_match]))
        return matches

    @cached_property
    def _both_ways(self) -> tuple[np.ndarray, np.ndarray]:
        """The bottom layer as an undirected graph in CSR form: per-node offsets and edge targets."""
        bottom = self.layers[-1]
        sources = np.arange(len(bottom), dtype=np.int32).repeat(bottom.shape[1])
        sources, targets = np.append(sources, bottom), np.append(bottom, sources)
        sources, targets = sources[sources != targets], targets[sources != targets]
        return (
            lengths_to_offsets(np.bincount(sources, minlength=len(bottom))),
            targets[sources.argsort()],
        )

    def _insert(
        self, layer: np.ndarray, batch: np.ndarray, degree: int, beam: int
    ) -> None:
        points = self.points[batch]
        nearest = self._search(layer, points, self._descend(points, self.layers), beam)[
            0
        ]
        # Graph search cannot reach nodes in the same batch, so compare those directly.
        in_batch = batch[np.argsort(-points @ points.T, axis=1)[:, :degree]]
        layer[batch, :degree] = selected = self._diverse(
            batch, np.hstack([nearest, in_batch]), degree
        )

        # Add reverse edges from each selected node to its nearest new nodes, pruning on overflow.
        order = np.lexsort((-self._cosines(selected, points).ravel(), selected.ravel()))
        targets = selected.ravel()[order]
        sources = batch.repeat(degree)[order]
        offsets = find_run_offsets(targets)
        nodes = targets[offsets[:-1]]
        counts = np.minimum(np.diff(offsets), degree)
        incoming = nodes[:, None].repeat(counts.max(), axis=1)
        incoming[np.arange(counts.max()) < counts[:, None]] = sources[
            concat_ranges(offsets[:-1], counts)
        ]
        candidates = np.sort(np.hstack([layer[nodes], incoming]), axis=1)
        is_padding = (candidates == nodes[:, None]) | (
            np.diff(candidates, axis=1, prepend=-1) == 0
        )
        candidates = np.where(is_padding, nodes[:, None], candidates)
        candidates = np.take_along_axis(
            candidates, is_padding.argsort(axis=1, stable=True), axis=1
        )
        layer[nodes] = candidates[:, : 2 * degree]
        overflow_rows = np.flatnonzero(candidates[:, 2 * degree] != nodes)
        n_keep = degree * 3 // 2
        for block in np.split(
            overflow_rows, range(_PRUNE_BLOCK, len(overflow_rows), _PRUNE_BLOCK)
        ):
            layer[nodes[block], :n_keep] = self._diverse(
                nodes[block], candidates[block], n_keep
            )
            layer[nodes[block], n_keep:] = nodes[block, None]

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select nearest neighbours, deferring any closer to a selected one than to the node."""
        vectors = self.points[candidates]
        rows = np.arange(len(nodes))
        pairwise_cosines = vectors @ vectors.transpose(0, 2, 1)
        cosines = self._cosines(candidates, self.points[nodes])
        priority = np.where(candidates == nodes[:, None], -np.inf, cosines)
        selected = np.empty((len(nodes), count), np.int32)
        for slot in range(count):
            best = rows, priority.argmax(axis=1)
            selected[:, slot] = np.where(
                priority[best] > -np.inf, candidates[best], nodes
            )
            np.minimum(
                priority,
                cosines - 4,
                out=priority,
                where=pairwise_cosines[best] > cosines,
            )
            priority[candidates == selected[:, slot, None]] = -np.inf
        return selected

    def _cosines(self, nodes: np.ndarray, queries: np.ndarray) -> np.ndarray:
        return np.matmul(self.points.take(nodes, axis=0), queries[:, :, None])[:, :, 0]

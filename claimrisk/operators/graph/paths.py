"""Brandes' shortest-path search (2001), batched over many sources and distributed for graphs of any size.

Vertices are hash-partitioned into *blocks* of bounded size, and sources are grouped into *batches* of
``SOURCES_PER_BATCH``. Each task processes one batch in one block, and Spark shuffles the messages between blocks. There
are three passes: distances, shortest-path counts forward from each source, and dependencies backward towards it.

A *slot* is a vertex's index in its block, a *lane* is a source's index in its batch, and an *entry* is the flat index
``lane * width + slot``. A *tile* holds the arcs between two blocks. All entries that one block sends to another in a
step are packed into one binary payload (the ``cell`` column). A distance is sent only when it has improved, and only
once per neighbouring block, regardless of how many arcs lead there.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps

from claimrisk.functions.sql import assign, named_columns
from claimrisk.operators.graph.core import to_directed_arcs
from claimrisk.operators.graph.messages import Arcs, Step, create_loop_session
from claimrisk.operators.joins import lookup_join
from claimrisk.runtime.cells import packed, to_numpy_columns
from claimrisk.runtime.scratch import TemporaryTables
from claimrisk.runtime.sessions import bind_to_session
from claimrisk.runtime.shipping import ship_library

SOURCES_PER_BATCH = 32

# Edge weight as a fixed-point distance in millionths, so that paths of equal length compare exactly equal.
EDGE_LENGTH_EXPR = "greatest(round(round(least(weight, 1e280D), 6) * 1e6D), 1D)"

STEPS_PER_JOB = 5
# Batches are processed in waves to bound the state size. This config sets the target for arcs * batches per wave.
WAVE_ARCS_CONF = "spark.claimrisk.waveArcs"
DEFAULT_WAVE_ARCS = "8000000"
MIN_WAVE_BATCHES = 8
# Upper bounds on the average number of vertices (configurable per session) and arcs per block.
BLOCK_VERTICES_CONF = "spark.claimrisk.blockVertices"
DEFAULT_BLOCK_VERTICES = "150000"
ARCS_PER_BLOCK = 2_000_000

_GROUP_KEYS = ("block", "batch")
_GROUP_ID_EXPR = "shiftleft(batch, 32) + block"
# Each payload belongs to ``block``. ``other`` is the remote block, or ``_LOCAL_STATE_ID`` for the block's own state.
_PAYLOAD_SCHEMA = "block long, batch long, other long, hops long, cell binary"
_LOCAL_STATE_ID = -1


class _PackedArcs(Arcs):
    """Arcs packed into tiles, which are cogrouped with the payloads for the same block and batch."""

    @classmethod
    def of_tiles(cls, tiles: DataFrame, tables: TemporaryTables) -> Arcs:
        return cls(assign(tiles, id=_GROUP_ID_EXPR), ("id",), None).pinned(tables)

    def send(self, state: DataFrame) -> PandasCogroupedOps:
        return self.rows.groupBy("id").cogroup(
            assign(state, id=_GROUP_ID_EXPR).groupBy("id")
        )


@dataclass(frozen=True)
class ShortestPathSearch:
    """A block-partitioned graph prepared for shortest-path searches.

    ``arcs`` holds the tiles, persisted once for all waves. ``seats`` maps each vertex to its block and to a slot
    less than ``width``.
    """

    arcs: Arcs
    seats: DataFrame
    width: int
    wave_batches: int

    @classmethod
    def over(
        cls,
        edges: DataFrame,
        vertices: DataFrame,
        num_batches: int,
        tables: TemporaryTables,
    ) -> ShortestPathSearch:
        """Prepare to search about ``num_batches`` batches over the undirected edges between ``vertices`` ``(id, mass)``."""
        spark = edges.sparkSession
        ship_library(spark)
        vertex_count = vertices.count()
        arc_count = 2 * edges.count() + vertex_count
        wave_batches = max(
            MIN_WAVE_BATCHES,
            int(spark.conf.get(WAVE_ARCS_CONF, DEFAULT_WAVE_ARCS)) // max(arc_count, 1),
        )
        wave_batches = min(wave_batches, max(num_batches, MIN_WAVE_BATCHES))
        loop_session = create_loop_session(spark, arc_count * wave_batches)
        block_vertices = int(
            spark.conf.get(BLOCK_VERTICES_CONF, DEFAULT_BLOCK_VERTICES)
        )
        num_blocks = max(
            2,
            math.ceil(vertex_count / block_vertices),
            math.ceil(arc_count / ARCS_PER_BLOCK),
        )
        vertex_blocks = assign(vertices, block=f"pmod(xxhash64(id), {num_blocks})")
        vertex_index = tables.store(
            assign(
                vertex_blocks,
                slot="row_number() OVER (PARTITION BY block ORDER BY id) - 1",
            )
        )
        (width,) = vertex_index.selectExpr("zeroifnull(max(slot)) + 1").first()
        for endpoint in ("src", "dst"):
            lookup = vertex_index.selectExpr(
                f"id AS {endpoint}", "struct(block, slot) AS seat"
            )
            edges = assign(
                lookup_join(edges, lookup, endpoint, "inner", row_key="src, dst"),
                **{endpoint: "seat"},
            ).drop("seat")
        endpoint_cols = named_columns(
            block="id.block",
            other="neighbour.block",
            ours="id.slot",
            theirs="neighbour.slot",
        )
        arcs = to_directed_arcs(edges, length=EDGE_LENGTH_EXPR).select(
            *endpoint_cols, "length"
        )
        tiles = arcs.groupBy("block", "other").applyInArrow(
            _pack_tile, "block long, other long, cell binary"
        )
        replicated_tiles = _replicate_per_batch(
            tables.store(tiles, loop_session), wave_batches
        )
        return cls(
            _PackedArcs.of_tiles(replicated_tiles, tables),
            vertex_index,
            width,
            wave_batches,
        )

    def dependencies(self, sources: DataFrame, tables: TemporaryTables) -> DataFrame:
        """Return ``(id, total, squares, stops)`` per vertex and batch, summed over the other sources that reach it.

        ``total`` and ``squares`` are the sum and sum of squares of the source dependencies. A source's dependency is
        the fraction of its shortest paths that pass through the vertex, summed over all targets. Sources are weighted
        by ``weight`` and targets by ``mass``. ``stops`` is the number of intermediate vertices on the path from the
        source; if shortest paths differ in that number, the distinct values are summed.
        """
        arcs = self.arcs
        loop_session = self.arcs.rows.sparkSession
        width = self.width
        indexed_sources = assign(
            sources.join(self.seats.select("id", "block", "slot"), "id"),
            entry=f"lane * {width} + slot",
        )
        initial_state = tables.store(
            indexed_sources.groupBy(*_GROUP_KEYS).applyInArrow(_start, _PAYLOAD_SCHEMA),
            loop_session,
        )

        def make_step(func: Callable[..., pa.Table], *args: object) -> Step:
            def process_group(left: pa.Table, right: pa.Table) -> pa.Table:
                return func(width, left, right, *args) if len(right) else pa.table({})

            return lambda cogrouped: cogrouped.applyInArrow(
                process_group, _PAYLOAD_SCHEMA
            )

        def propagate(amounts: DataFrame, outward: bool, *carried: str) -> DataFrame:
            path_arcs = _PackedArcs.of_tiles(
                make_step(_find_shortest_path_arcs, outward)(
                    arcs.send(final_distances)
                ),
                tables,
            )
            return path_arcs.spread(
                amounts, make_step(_propagate_amounts, carried), tables
            )

        distances = arcs.settle(
            initial_state,
            make_step(_relax_distances),
            f"other <> {_LOCAL_STATE_ID}",
            STEPS_PER_JOB,
            tables,
        )
        final_distances = make_step(_send_final_distances)(arcs.send(distances))
        masses = _replicate_per_batch(
            bind_to_session(self.seats, loop_session).where("mass > 1"),
            self.wave_batches,
        )
        path_counts = tables.store(
            make_step(_count_paths)(
                _cogroup_by_block(
                    masses, propagate(initial_state, True, "amount", "weighted")
                )
            )
        )
        cogrouped = _cogroup_by_block(
            path_counts, propagate(path_counts, False, "amount")
        )
        schema = "block long, slot long, total double, squares double, stops double"
        sums = cogrouped.applyInArrow(
            lambda counts, messages: _sum_dependencies(width, counts, messages), schema
        )
        return sums.join(self.seats, ["block", "slot"]).select(
            "id", "total", "squares", "stops"
        )


def assign_source_batches(
    sources: DataFrame, start_batch: int, end_batch: int
) -> DataFrame:
    """Return ``(id, weight, batch, lane)`` for the sources whose ``position`` is in batches ``[start_batch, end_batch)``."""
    selected = sources.where(
        f"position >= {start_batch * SOURCES_PER_BATCH} AND position < {end_batch * SOURCES_PER_BATCH}"
    )
    return selected.select(
        "id",
        "weight",
        *named_columns(
            batch=f"position div {SOURCES_PER_BATCH} - {start_batch}",
            lane=f"position % {SOURCES_PER_BATCH}",
        ),
    )


def _replicate_per_batch(df: DataFrame, num_batches: int) -> DataFrame:
    return assign(df, batch=f"explode(sequence(0L, {num_batches - 1}L))")


def _cogroup_by_block(left: DataFrame, right: DataFrame) -> PandasCogroupedOps:
    return left.groupBy(*_GROUP_KEYS).cogroup(right.groupBy(*_GROUP_KEYS))


def _build_message_table(
    group: pa.Table,
    hops: int,
    local_state: bytes | None,
    outgoing: Iterable[tuple[int, bytes]] = (),
) -> pa.Table:
    """Build the rows for a ``group``'s ``local_state`` and its ``outgoing`` payloads to other blocks."""
    block, batch = (group[key][0].as_py() for key in _GROUP_KEYS)
    messages = [(receiver, block, payload) for receiver, payload in outgoing] + (
        [(block, _LOCAL_STATE_ID, local_state)] if local_state else []
    )
    return pa.Table.from_pylist(
        [
            {
                "block": receiver,
                "batch": batch,
                "other": sender,
                "hops": hops,
                "cell": payload,
            }
            for receiver, sender, payload in messages
        ]
    )


def _index_payloads_by_block(payloads: pa.Table) -> dict[int, bytes]:
    return dict(zip(payloads["other"].to_pylist(), payloads["cell"].to_pylist()))


def _pack_tile(arcs: pa.Table) -> pa.Table:
    arcs = arcs.sort_by([("theirs", "ascending"), ("ours", "ascending")])
    payload = packed(
        ["theirs"],
        **{name: arcs[name].to_numpy() for name in ("ours", "theirs", "length")},
    )
    return pa.table(
        {"block": arcs["block"][:1], "other": arcs["other"][:1], "cell": [payload]}
    )


def _start(sources: pa.Table) -> pa.Table:
    entries, weights = (sources[name].to_numpy() for name in ("entry", "weight"))
    return _build_message_table(
        sources,
        0,
        packed(
            entry=entries, amount=np.ones(len(entries)), weighted=weights.astype(float)
        ),
    )


def _iter_incoming_updates(
    width: int, tile: bytes, updates: bytes
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per lane, the local entry, remote entry, remote distance and length of arcs with an updated remote end."""
    local_slots, remote_slots, lengths = to_numpy_columns(
        tile, "ours", "theirs", "length"
    )
    entries, distances = to_numpy_columns(updates, "entry", "distance")
    degrees = np.bincount(remote_slots, minlength=width)
    end_offsets = np.cumsum(degrees)
    lane_offsets = np.searchsorted(entries, np.arange(SOURCES_PER_BATCH + 1) * width)
    for lane in np.flatnonzero(np.diff(lane_offsets)):
        slots = entries[lane_offsets[lane] : lane_offsets[lane + 1]] - lane * width
        update_idx = np.repeat(np.arange(len(slots)), degrees[slots])
        arc_idx = (end_offsets[slots] - np.cumsum(degrees[slots]))[
            update_idx
        ] + np.arange(len(update_idx))
        update_idx += lane_offsets[lane]
        yield local_slots[arc_idx] + lane * width, entries[update_idx], distances[
            update_idx
        ], lengths[arc_idx]


def _iter_outgoing_updates(
    width: int, tiles: dict[int, bytes], distances: np.ndarray, is_updated: np.ndarray
) -> Iterator[tuple[int, bytes]]:
    """Yield, per neighbouring block, the updated distances of the vertices that have an arc to it."""
    for remote_block, tile in tiles.items():
        is_linked = np.bincount(*to_numpy_columns(tile, "ours"), minlength=width) > 0
        if len(
            entries := np.flatnonzero(
                is_updated.reshape(SOURCES_PER_BATCH, width) & is_linked
            )
        ):
            yield remote_block, packed(
                ["entry"], entry=entries, distance=distances[entries]
            )


def _relax_distances(width: int, arcs: pa.Table, received: pa.Table) -> pa.Table:
    """Relax the block's distances (infinite until reached) with the received updates, and send those that improved."""
    tiles = _index_payloads_by_block(arcs)
    payloads = _index_payloads_by_block(received)
    local_state = payloads.pop(_LOCAL_STATE_ID, None)
    previous = np.full(SOURCES_PER_BATCH * width, np.inf)
    if received["hops"][0].as_py() == 0:
        distances = previous.copy()
        distances[to_numpy_columns(local_state, "entry")[0]] = 0
    elif not payloads:
        return received.drop_columns("id")
    else:
        previous = (
            to_numpy_columns(local_state, "distance")[0] if local_state else previous
        )
        distances = previous.copy()
    for remote_block, updates in payloads.items():
        for local_entries, _, remote_distances, lengths in _iter_incoming_updates(
            width, tiles[remote_block], updates
        ):
            np.minimum.at(distances, local_entries, remote_distances + lengths)
    return _build_message_table(
        received,
        1,
        packed(distance=distances),
        _iter_outgoing_updates(width, tiles, distances, distances < previous),
    )


def _send_final_distances(width: int, arcs: pa.Table, settled: pa.Table) -> pa.Table:
    local_state = _index_payloads_by_block(settled)[_LOCAL_STATE_ID]
    (distances,) = to_numpy_columns(local_state, "distance")
    return _build_message_table(
        settled,
        1,
        local_state,
        _iter_outgoing_updates(
            width, _index_payloads_by_block(arcs), distances, np.isfinite(distances)
        ),
    )


def _find_shortest_path_arcs(
    width: int, arcs: pa.Table, announced: pa.Table, outward: bool
) -> pa.Table:
    """Return the ``(local, remote)`` entry pairs that lie on shortest paths, per neighbouring block.

    The local entry is the one nearer to the source if ``outward`` is true, and the farther one otherwise.
    """
    tiles = _index_payloads_by_block(arcs)
    payloads = _index_payloads_by_block(announced)
    rows = []
    (distances,) = to_numpy_columns(payloads.pop(_LOCAL_STATE_ID), "distance")
    (base_row,) = announced.select([*_GROUP_KEYS, "hops"])[:1].to_pylist()
    for remote_block, updates in payloads.items():
        pairs = []
        for (
            local_entries,
            remote_entries,
            remote_distances,
            lengths,
        ) in _iter_incoming_updates(width, tiles[remote_block], updates):
            near, far = (
                (distances[local_entries], remote_distances)
                if outward
                else (remote_distances, distances[local_entries])
            )
            on_path = np.flatnonzero((near + lengths == far) & (near < far))
            pairs.append([local_entries[on_path], remote_entries[on_path]])
        local_entries, remote_entries = np.concatenate(pairs, axis=1)
        rows.append(
            base_row
            | {
                "other": remote_block,
                "cell": packed(
                    ["ours", "theirs"], ours=local_entries, theirs=remote_entries
                ),
            }
        )
    return pa.Table.from_pylist(rows)


def _sum_messages(
    width: int, received: pa.Table, column_names: Sequence[str]
) -> np.ndarray:
    """Sum the received values per entry, returning one array row per column name."""
    sums = np.zeros((len(column_names), SOURCES_PER_BATCH * width))
    for payload in received.sort_by([("hops", "ascending"), ("other", "ascending")])[
        "cell"
    ]:
        entries, *columns = to_numpy_columns(payload.as_py(), "entry", *column_names)
        for row, column in zip(sums, columns):
            np.add.at(row, entries, column)
    return sums


def _propagate_amounts(
    width: int, shortest: pa.Table, received: pa.Table, carried: Sequence[str]
) -> pa.Table:
    """Forward the received amounts one hop within their lane. Propagation terminates because the arcs form a DAG."""
    sums = _sum_messages(width, received, carried)
    outgoing = []
    is_active = sums[0] != 0
    for remote_block, tile in _index_payloads_by_block(shortest).items():
        local_entries, remote_entries = to_numpy_columns(tile, "ours", "theirs")
        if len(active_arcs := np.flatnonzero(is_active[local_entries])):
            outgoing.append(
                (
                    remote_block,
                    packed(
                        ["entry"],
                        entry=remote_entries[active_arcs],
                        **dict(zip(carried, sums[:, local_entries[active_arcs]])),
                    ),
                )
            )
    return _build_message_table(
        received, received["hops"][0].as_py() + 1, None, outgoing
    )


def _count_paths(width: int, masses: pa.Table, arrived: pa.Table) -> pa.Table:
    """Count the shortest paths to each target, and set ``amount`` to its mass per path for the backward pass."""
    path_counts, weighted_counts = _sum_messages(width, arrived, ["amount", "weighted"])
    stops, last_hops = np.zeros((2, SOURCES_PER_BATCH * width), np.int64)
    sorted_messages = arrived.sort_by("hops")
    for hops, payload in zip(
        sorted_messages["hops"].to_pylist(), sorted_messages["cell"]
    ):
        (entries,) = to_numpy_columns(payload.as_py(), "entry")
        stops[entries[last_hops[entries] < hops]] += hops - 1
        last_hops[entries] = hops
    mass = np.ones(width)
    mass[masses["slot"].to_numpy()] = masses["mass"].to_numpy()
    entries = np.flatnonzero(path_counts)
    columns = {
        "amount": mass[entries % width] / path_counts[entries],
        "weighted": weighted_counts[entries],
        "stops": stops[entries],
    }
    return _build_message_table(arrived, 0, packed(["entry"], entry=entries, **columns))


def _sum_dependencies(
    width: int, path_counts: pa.Table, backward_messages: pa.Table
) -> pa.Table:
    if not len(path_counts):
        return pa.table({})
    entries, weighted_counts, stops = to_numpy_columns(
        path_counts["cell"][0].as_py(), "entry", "weighted", "stops"
    )
    dependency = (
        weighted_counts
        * _sum_messages(width, backward_messages, ["amount"])[0, entries]
    )
    metrics = {"total": dependency, "squares": dependency * dependency, "stops": stops}
    sums = {
        name: np.bincount(entries % width, values, width)
        for name, values in metrics.items()
    }
    return pa.table(
        {
            "block": np.full(width, path_counts["block"][0].as_py()),
            "slot": np.arange(width),
            **sums,
        }
    )

"""A symmetric graph packed into one block of vertices per partition, for algorithms that scan all arcs each iteration.

A block stores the incoming arcs of its vertices as integer indices. Because every arc has a reverse arc, each pair of
blocks agrees on which vertices they exchange values for, and in which order. An iteration therefore shuffles only
values, without vertex ids, in one binary payload per pair of blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, PandasCogroupedOps

from claimrisk.functions.sql import assign
from claimrisk.operators.graph.messages import Arcs, partition_id_expr
from claimrisk.runtime.cells import packed, to_numpy_columns
from claimrisk.runtime.scratch import TemporaryTables
from claimrisk.runtime.sessions import get_shuffle_partitions
from claimrisk.runtime.shipping import ship_library
from claimrisk.runtime.workers import freeze_modules

# Session config for the minimum number of arcs at which packing is worth its overhead.
PACKED_ARCS_CONF = "spark.claimrisk.packedArcs"
DEFAULT_PACKED_ARCS = "50000"

# A message of type ``kind`` with payload ``cell``, from source block ``origin`` to destination block ``inbox``.
MESSAGE_SCHEMA = "inbox int, origin int, kind string, cell binary"
BlockMessage = tuple[int, int, str, bytes]


class BlockedGraph(Arcs):
    """A graph stored as one ``(inbox, ids, arcs, routes)`` row per block, cogrouped with that block's messages."""

    @staticmethod
    def suit(arcs: Arcs, num_arcs: int) -> bool:
        """Return whether ``arcs`` should be packed. Graphs with hubs are not, as a hub would skew its block."""
        return not arcs.salt and num_arcs >= int(
            arcs.rows.sparkSession.conf.get(PACKED_ARCS_CONF, DEFAULT_PACKED_ARCS)
        )

    @classmethod
    def packing(cls, arcs: Arcs, tables: TemporaryTables) -> BlockedGraph:
        """Pack weighted ``arcs`` into pinned blocks. The arcs must be symmetric, with a self-loop on every vertex."""
        spark = arcs.rows.sparkSession
        ship_library(spark)
        num_blocks = get_shuffle_partitions(spark)
        arc_rows = assign(arcs.rows, origin=partition_id_expr("id", num_blocks))
        if not arcs.place:
            arc_rows = assign(
                arc_rows, inbox=partition_id_expr("neighbour", num_blocks)
            ).repartitionById(num_blocks, "inbox")
        schema = f"inbox int, ids array<{dict(arc_rows.dtypes)['id']}>, arcs binary, routes binary"
        blocks = arc_rows.groupBy("inbox").applyInArrow(_pack_block, schema)
        return cls(tables.pin_numbered(blocks, num_blocks, "inbox"), ("inbox",), None)

    @property
    def count(self) -> int:
        """The number of blocks, including empty ones."""
        return get_shuffle_partitions(self.rows.sparkSession)

    def send(self, state: DataFrame, *block_exprs: str) -> PandasCogroupedOps:
        """Cogroup the blocks with ``state`` on ``inbox``, first projecting the blocks to ``block_exprs`` if given."""
        blocks = (
            self.rows.selectExpr("inbox", *block_exprs) if block_exprs else self.rows
        )
        return blocks.groupBy("inbox").cogroup(
            state.repartitionById(self.count, "inbox").groupBy("inbox")
        )


@dataclass(frozen=True)
class GraphBlock:
    """A block deserialized inside a task, with its arcs sorted by ``receiver``.

    ``receiver`` indexes the block's own ids, and ``sender`` indexes the vertices it receives values from. ``listener``
    and ``told`` form the routing table: block ``listener[i]`` receives the value of local vertex ``told[i]``.
    """

    number: int
    receiver: np.ndarray
    sender: np.ndarray
    weight: np.ndarray
    is_loop: np.ndarray
    listener: np.ndarray
    told: np.ndarray

    @classmethod
    def of(cls, row: pa.Table) -> GraphBlock:
        """Deserialize a row of ``BlockedGraph``."""
        freeze_modules()
        arcs = to_numpy_columns(
            row["arcs"][0].as_py(), "receiver", "sender", "weight", "is_loop"
        )
        return cls(
            row["inbox"][0].as_py(),
            *arcs,
            *to_numpy_columns(row["routes"][0].as_py(), "listener", "told"),
        )

    def received(self, arc_values: np.ndarray) -> np.ndarray:
        """Sum ``arc_values`` by receiving vertex."""
        return np.add.reduceat(arc_values, find_run_starts(self.receiver))

    def tell(self, kind: str, values: np.ndarray) -> list[BlockMessage]:
        """Build messages carrying one value per vertex. ``decode_messages`` returns them indexed by ``sender``."""
        return encode_messages(
            self.listener, self.number, kind, value=values.take(self.told)
        )

    def keep(self, kind: str, **columns: np.ndarray) -> BlockMessage:
        """Build a message addressed to this block itself."""
        return self.number, self.number, kind, _serialize_columns(**columns)


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def encode_messages(
    destinations: np.ndarray, origin: int, kind: str, **columns: np.ndarray
) -> list[BlockMessage]:
    """Split the rows of ``columns`` into one message per destination block, preserving row order."""
    order = np.argsort(destinations, kind="stable")
    return [
        (
            int(destinations[indices[0]]),
            origin,
            kind,
            _serialize_columns(
                **{name: column.take(indices) for name, column in columns.items()}
            ),
        )
        for indices in np.split(order, find_run_starts(destinations.take(order)))[1:]
    ]


def messages_to_table(
    block_messages: list[BlockMessage], **metrics: int | bool
) -> pa.Table:
    """Convert messages to ``MESSAGE_SCHEMA`` rows. ``metrics`` become extra columns, null except in the first row."""
    inbox, origin, kind, payload = zip(*block_messages)
    address_columns = {
        "inbox": pa.array(inbox, pa.int32()),
        "origin": pa.array(origin, pa.int32()),
    }
    metric_columns = {
        name: [value] + [None] * (len(block_messages) - 1)
        for name, value in metrics.items()
    }
    return pa.table(
        {**address_columns, "kind": kind, "cell": payload, **metric_columns}
    )


def decode_messages(
    messages: pa.Table, kind: str, *column_names: str
) -> list[np.ndarray]:
    """Decode and concatenate the given columns from all messages of type ``kind``, ordered by source block."""
    payloads = (
        messages.filter(pc.equal(messages["kind"], kind))
        .sort_by("origin")["cell"]
        .to_pylist()
    )
    return [
        np.concatenate(chunks)
        for chunks in zip(
            *(to_numpy_columns(payload, *column_names) for payload in payloads)
        )
    ]


def places(
    values: pa.ChunkedArray | np.ndarray, value_set: pa.Array | np.ndarray
) -> np.ndarray:
    """Return the index of each value in ``value_set``, which must be unique and contain all of ``values``."""
    return pc.index_in(values, pa.array(value_set)).to_numpy().astype(np.intp)


def _serialize_columns(**columns: np.ndarray) -> bytes:
    """Serialize columns, delta-encoding integers. Deltas use only the bits their range needs, even when unsorted."""
    return packed(
        [name for name, column in columns.items() if column.dtype.kind == "i"],
        **columns,
    )


def _pack_block(arcs: pa.Table) -> pa.Table:
    receiver_ids, sender_ids = (
        pc.unique(arcs[endpoint]).sort() for endpoint in ("neighbour", "id")
    )
    receiver = places(arcs["neighbour"], receiver_ids)
    origin = arcs["origin"].to_numpy().astype(np.intp)
    _, sender = np.unique(
        origin * len(sender_ids) + places(arcs["id"], sender_ids), return_inverse=True
    )
    columns = {
        "receiver": receiver,
        "sender": sender,
        "weight": arcs["weight"].to_numpy(),
        "is_loop": pc.equal(arcs["id"], arcs["neighbour"]).to_numpy(),
    }
    order = np.argsort(receiver * len(sender_ids) + sender)
    route_keys = np.sort(origin * len(receiver_ids) + receiver)
    route_blocks, route_vertices = divmod(
        route_keys.take(find_run_starts(route_keys)), len(receiver_ids)
    )
    return pa.table(
        {
            "inbox": arcs["inbox"][:1],
            "ids": pa.ListArray.from_arrays([0, len(receiver_ids)], receiver_ids),
            "arcs": [
                _serialize_columns(
                    **{name: column.take(order) for name, column in columns.items()}
                )
            ],
            "routes": [_serialize_columns(listener=route_blocks, told=route_vertices)],
        }
    )

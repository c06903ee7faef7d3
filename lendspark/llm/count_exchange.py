"""Multi-hop all-to-all exchange of keyed counts as packed rows, avoiding one row per pair of nodes.

Node IDs are treated as base-``fan_out`` numbers. Each *hop* routes an entry by swapping one digit of its current
node ID with the same digit of its destination. After the last hop it is at its destination and holds its sender's ID.
A node writes at most one row per digit value, so rows stay large and their number grows linearly with the node count.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from lendspark.llm.batches import lengths_to_offsets
from lendspark.workspace import get_shuffle_partitions

EXCHANGE_SCHEMA = "node int, peers binary, keys binary, counts binary"


class KeyCounts(NamedTuple):
    """Parallel arrays of peer node IDs (destination or source), 32-bit keys and 32-bit counts."""

    peers: np.ndarray
    keys: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class Exchange:
    """Routing topology whose node IDs have ``hops`` digits in base ``fan_out``."""

    fan_out: int
    hops: int

    @classmethod
    def among(cls, min_nodes: int, max_fan_out: int) -> Exchange:
        """Create the exchange with the fewest hops that has at least ``min_nodes`` nodes."""
        hops = 1
        while max_fan_out**hops < min_nodes:
            hops += 1
        return cls(min(math.ceil(min_nodes ** (1 / hops)), max_fan_out), hops)

    @property
    def nodes(self) -> int:
        """Total number of nodes."""
        return self.fan_out**self.hops

    def pack(self, node_id: int, entries: KeyCounts, hop: int = 0) -> pa.Table:
        """Serialize a node's outgoing entries into one packed row per next-hop node."""
        stride = self.fan_out**hop
        peers = entries.peers.astype(np.int32)
        node_digit = node_id // stride % self.fan_out
        peer_digits = peers // stride % self.fan_out
        sort_order = np.argsort(peer_digits, kind="stable")
        lengths = np.bincount(peer_digits)
        used_digits = np.flatnonzero(lengths)
        offsets = lengths_to_offsets(lengths[used_digits])
        columns = {
            "node": (node_id + (used_digits - node_digit) * stride).astype(np.int32)
        }
        for name, values, dtype in zip(
            KeyCounts._fields,
            (peers + (node_digit - peer_digits) * stride, *entries[1:]),
            self._kinds(),
        ):
            buffers = (offsets * dtype.itemsize).astype(np.int32), values.astype(dtype)[
                sort_order
            ]
            columns[name] = pa.Array.from_buffers(
                pa.binary(), len(used_digits), [None, *map(pa.py_buffer, buffers)]
            )
        return pa.table(columns)

    def unpack(self, packed_rows: pa.Table) -> KeyCounts:
        """Deserialize the packed rows received by one node."""
        columns = (
            b"".join(packed_rows[name].to_pylist()) for name in KeyCounts._fields
        )
        return KeyCounts(*map(np.frombuffer, columns, self._kinds()))

    def deliver(self, packed_df: DataFrame, hop: int = 1) -> GroupedData:
        """Route packed rows through the remaining hops and group them by destination node."""

        def forward(received: pa.Table) -> pa.Table:
            return self.pack(received["node"][0].as_py(), self.unpack(received), hop)

        grouped = packed_df.repartitionById(
            get_shuffle_partitions(packed_df.sparkSession), "node"
        ).groupBy("node")
        return (
            grouped
            if hop == self.hops
            else self.deliver(grouped.applyInArrow(forward, EXCHANGE_SCHEMA), hop + 1)
        )

    def _kinds(self) -> tuple[np.dtype, ...]:
        return (
            np.min_scalar_type(self.nodes - 1).newbyteorder("<"),
            np.dtype("<u4"),
            np.dtype("<u4"),
        )

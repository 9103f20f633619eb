"""Link 64-bit fingerprints within a small Hamming distance by bucketing them on the codewords of a covering code.

Anchors are the codewords of a Hamming code, which has covering radius 1: every value is at most one bit from its
nearest ("home") anchor. A value within `threshold` bits of another is therefore within `threshold + 1` bits of that
value's home anchor. Each fingerprint probes all anchors within that radius, and each anchor compares its probes
("visitors") with its home fingerprints.

Over all 64 bits, that would take about 100,000 probes per fingerprint. The code is instead applied to segments, with
the maximum distance split across their thresholds so that a near pair is within the threshold of at least one segment.
A distance of 4 uses two 31-bit segments with thresholds 1 and 2. That gives 2^26 anchors per segment and about 172
probes per fingerprint, with no false negatives.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    ceil,
    col,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from postpulse.sources import scratch

COVERING_RADIUS = 1
# A segment value shared by more fingerprints than this is a hot key of near duplicates, so its anchors are tiled.
CROWD = 256
# Approximate number of home and probe fingerprints per tile of a hot anchor.
TILE_HOMES = 1024
TILE_VISITORS = 16_384
# The tile plan is broadcast, so it is limited to this many of the hottest anchors. The rest are not split.
MAX_TILED_ANCHORS = 500_000
# A task reduces its buffered edges to a spanning forest whenever it has this many.
LINKS_IN_MEMORY = 1_000_000

# The low bits of a cell hold the segment and the anchor, and the high bits the tile.
_TILE_SHIFT = 37


class Segment(NamedTuple):
    """A bit range of a fingerprint covered by one Hamming code, with its Hamming distance threshold."""

    number: int
    width: int
    threshold: int

    @property
    def parity_checks(self) -> list[int]:
        """The parity-check bitmasks. Check j covers the 1-based positions that have bit j set."""
        num_checks = (self.width + 1).bit_length() - 1
        return [
            sum(1 << pos - 1 for pos in range(1, 2**num_checks) if pos >> j & 1)
            for j in range(num_checks)
        ]

    def of(self, fingerprint: Column) -> Column:
        """Return the `(segment, value, syndrome)` struct for a fingerprint. Anchors are the values with syndrome 0."""
        value = shiftrightunsigned(fingerprint, self.number * self.width).bitwiseAND(
            2**self.width - 1
        )
        syndrome = sum(
            bit_count(value.bitwiseAND(mask)) % 2 * 2**j
            for j, mask in enumerate(self.parity_checks)
        )
        prefixed_value = value + (self.number << self.width)
        return struct(
            lit(self.number).alias("segment"),
            prefixed_value.alias("value"),
            syndrome.alias("syndrome"),
        )

    def moves(self) -> Iterator[dict]:
        """Yield XOR masks within the probe radius. Each maps one syndrome's values to anchors, as probes or homes."""
        checks = self.parity_checks
        for distance in range(COVERING_RADIUS + self.threshold + 1):
            for positions in combinations(range(self.width), distance):
                flip_mask = sum(1 << pos for pos in positions)
                syndrome = sum(
                    (flip_mask & mask).bit_count() % 2 << j
                    for j, mask in enumerate(checks)
                )
                move = {
                    "segment": self.number,
                    "syndrome": syndrome,
                    "flips": flip_mask,
                }
                yield move | {"is_home": False}
                if distance == (syndrome != 0):
                    yield move | {"is_home": True}


def plan_segments(max_distance: int) -> list[Segment]:
    """Return segments with thresholds of at most 2, so any pair within `max_distance` matches on at least one."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    num_segments = max(2, math.ceil((max_distance + 1) / 3))
    bit_budgets = [(max_distance + 1 + i) // num_segments for i in range(num_segments)]
    return [
        Segment(i, min(31, 64 // num_segments), budget - 1)
        for i, budget in enumerate(bit_budgets)
        if budget
    ]


def _expand_to_anchors(values: DataFrame, moves: DataFrame) -> DataFrame:
    """Replicate each row for every `anchor` within the probe radius. A segment has at most about 5,000 `moves`."""
    expanded = values.join(broadcast(moves), ["segment", "syndrome"])
    return expanded.withColumn("anchor", col("value").bitwiseXOR(col("flips")))


def _plan_hot_anchor_tiles(
    values: DataFrame, moves: DataFrame
) -> scratch.MaterializedTable:
    """Return `(anchor, home_parts, visitor_parts)` for hot anchors that are too large for one task."""
    hot_values = (
        values.groupBy("segment", "syndrome", "value")
        .count()
        .filter(col("count") > CROWD)
    )

    def count_splits(has_role: Column, tile_size: int) -> Column:
        return greatest(ceil(F.sum(when(has_role, col("count"))) / tile_size), lit(1))

    num_tiles = col("home_parts") * col("visitor_parts")
    grids = (
        _expand_to_anchors(hot_values, moves)
        .groupBy("anchor")
        .agg(
            count_splits(col("is_home"), TILE_HOMES).alias("home_parts"),
            count_splits(~col("is_home"), TILE_VISITORS).alias("visitor_parts"),
        )
    )
    return scratch.save(
        grids.filter(num_tiles > 1).orderBy(num_tiles.desc()).limit(MAX_TILED_ANCHORS),
        "tilings",
    )


def _assign_cells(
    anchor_rows: DataFrame, tile_plan: scratch.MaterializedTable
) -> DataFrame:
    """Add `cell`: the anchor, or each tile in one row or column of its grid, so every home pairs with every probe."""
    if not tile_plan.size:
        return anchor_rows.withColumnRenamed("anchor", "cell")
    num_rows = col("home_parts")
    num_cols = col("visitor_parts")
    salt = xxhash64("fingerprint")
    first_in_row = pmod(salt, num_rows) * num_cols
    tiles = (
        when(num_rows.isNull(), array(lit(0).cast("bigint")))
        .when(col("is_home"), sequence(first_in_row, first_in_row + num_cols - 1))
        .otherwise(sequence(pmod(salt, num_cols), num_rows * num_cols - 1, num_cols))
    )
    tiled = anchor_rows.join(broadcast(tile_plan.rows), "anchor", "left").withColumn(
        "tile", explode(tiles)
    )
    return tiled.withColumn(
        "cell", shiftleft("tile", _TILE_SHIFT).bitwiseOR(col("anchor"))
    )


def _find_near_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    """Compare probes with homes in input sorted by cell, homes first. Only one cell's homes carry across batches."""
    home_cells = homes = np.empty(0, np.int64)
    for batch in filter(len, batches):
        sort_keys, fingerprints = (column.to_numpy() for column in batch.columns)
        cells, is_home = sort_keys >> 1, sort_keys & 1 == 0
        carry_over = home_cells == cells[0]
        home_cells = np.concatenate([home_cells[carry_over], cells[is_home]])
        homes = np.concatenate([homes[carry_over], fingerprints[is_home]])
        probes = fingerprints[~is_home]
        pos, end = (
            np.searchsorted(home_cells, cells[~is_home], side)
            for side in ("left", "right")
        )
        while (is_active := pos < end).any():
            if not is_active.all():
                pos = pos[is_active]
                end = end[is_active]
                probes = probes[is_active]
            candidates = homes[pos]
            is_near = (candidates < probes) & (
                np.bitwise_count((candidates ^ probes).view(np.uint64)) <= max_distance
            )
            if is_near.any():
                yield np.stack([candidates[is_near], probes[is_near]])
            pos += 1


def _build_spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Return edges from the smallest node of each connected component to each of its other nodes."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return np.stack([nodes[roots], nodes])[:, roots != np.arange(len(nodes))]


def _link_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int, most_held: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's near pairs, reduced to spanning forests so that dense clusters never emit all their pairs."""
    edges, num_buffered = [], 0
    for pairs in _find_near_pairs(batches, max_distance):
        edges.append(pairs)
        num_buffered += pairs.shape[1]
        if num_buffered >= most_held:
            forest = _build_spanning_forest(np.hstack(edges))
            edges, num_buffered = [forest], forest.shape[1]
            if 2 * num_buffered >= most_held:
                yield pa.record_batch(list(forest), names=["src", "dst"])
                edges, num_buffered = [], 0
    if edges:
        yield pa.record_batch(
            list(_build_spanning_forest(np.hstack(edges))), names=["src", "dst"]
        )


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return `(src, dst)` edges that connect distinct `fingerprint` values as all pairs within `max_distance` would."""
    segments = plan_segments(max_distance)
    moves = fingerprints.sparkSession.createDataFrame(
        pa.Table.from_pylist([move for seg in segments for move in seg.moves()]),
        "segment int, syndrome int, flips bigint, is_home boolean",
    )
    values = fingerprints.select(
        "fingerprint", inline(array(*(seg.of(col("fingerprint")) for seg in segments)))
    )
    # Packing the cell and role (homes first) into one integer lets Spark use radix sort instead of comparing rows.
    sort_key = shiftleft("cell", 1) + (~col("is_home")).cast("int")
    return (
        _assign_cells(
            _expand_to_anchors(values, moves), _plan_hot_anchor_tiles(values, moves)
        )
        .select(sort_key.alias("seat"), "fingerprint")
        .repartition(shiftright("seat", 1))
        .sortWithinPartitions("seat")
        .mapInArrow(
            partial(_link_cells, max_distance=max_distance, most_held=LINKS_IN_MEMORY),
            "src bigint, dst bigint",
        )
    )

"""Distributed summation of large arrays, such as counts and gradients during model fitting."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from postgrove.runtime import broadcast_limit, freeze_worker_gc

BLOCK_CELLS = 1 << 15
BLOCK_SCHEMA = "block bigint, cells binary, sums binary"
BYTES_PER_CELL = 10

Adder = Callable[[pa.RecordBatch, np.ndarray], None]


def sum_arrays(
    rows: DataFrame, add: Adder, n_cells: int, most_sums: float = math.inf
) -> np.ndarray:
    """Sum ``rows`` into a flat array in one pass, calling ``add(batch, cells)`` per Arrow batch.

    Tasks emit their non-zero cells in blocks, which are reduced by block ID on the executors, so
    the driver collects at most one full array. The reduce stage is skipped if ``most_sums``, an
    upper bound on the non-zero cells across all tasks, fits within the broadcast limit.
    """
    blocks = rows.mapInArrow(_make_partition_summer(add, n_cells), BLOCK_SCHEMA)
    if most_sums * BYTES_PER_CELL > broadcast_limit(rows.sparkSession):
        by_block = blocks.repartition("block")
        blocks = by_block.mapInArrow(
            _make_partition_summer(_add_blocks, n_cells), BLOCK_SCHEMA
        )
    totals = np.zeros(n_cells)
    _add_blocks(blocks.toArrow(), totals)
    return totals


def _make_partition_summer(
    add: Adder, n_cells: int
) -> Callable[..., Iterator[pa.RecordBatch]]:
    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freeze_worker_gc()
        cells = np.zeros(n_cells)
        for batch in batches:
            add(batch, cells)
        blocks = []
        for block_id, start in enumerate(range(0, n_cells, BLOCK_CELLS)):
            sums = cells[start : start + BLOCK_CELLS]
            if len(nonzero := np.flatnonzero(sums != 0)):
                offsets = nonzero.astype(np.uint16).tobytes()
                blocks.append(
                    {
                        "block": block_id,
                        "cells": offsets,
                        "sums": sums[nonzero].tobytes(),
                    }
                )
        if blocks:
            yield pa.RecordBatch.from_pylist(blocks)

    return sum_partition


def _add_blocks(blocks: pa.RecordBatch | pa.Table, cells: np.ndarray) -> None:
    for block in blocks.to_pylist():
        offsets = np.frombuffer(block["cells"], np.uint16)
        sums = np.frombuffer(block["sums"])
        cells[block["block"] * BLOCK_CELLS :][offsets] += sums

"""The nearest rows of one table for every row of another, exactly and in blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txscore.operators.forest import vector_matrix
from txscore.session import cut_lineage

# Blocks have about BLOCK_ROWS rows until there are MOST_BLOCKS of them, and grow from there.
BLOCK_ROWS = 4096
MOST_BLOCKS = 10_000
SLICE_ROWS = 20_000
CELLS = 1 << 20


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Euclidean distance of each row of ``x`` to each of ``y``; equal infinities are 0 apart."""
    total = np.zeros((len(x), len(y)))
    with np.errstate(invalid="ignore", over="ignore"):
        for a, b in zip(x.T[:, :, None], y.T):
            total += np.where(a == b, 0.0, a - b) ** 2
    return np.sqrt(total)


def nearest_rows(asked: DataFrame, known: DataFrame, k: int, width: int) -> DataFrame:
    """``asked_id, rank, known_id, distance``: for each row of ``asked(asked_id,
    features)`` the ``k`` nearest of ``known(known_id, features)``, ties to the
    smaller ``known_id``.

    Features are complete vectors of ``width`` numbers; ids are unique. Some known
    rows serve as centres, and each known row joins the block of its nearest
    centre. The distance to the ``k``-th nearest centre limits how far the
    answers can be, so a row is only compared with blocks that reach that close.
    With fewer than ``k`` known rows there are fewer answers.
    """
    spark = asked.sparkSession
    known = cut_lineage(known.select("known_id", "features"))
    n_centres = min(MOST_BLOCKS, known.count() // BLOCK_ROWS + 1)
    drawn = known.orderBy(F.xxhash64("known_id"), "known_id").limit(n_centres).collect()
    centres = np.array([r.features for r in drawn], np.float64).reshape(-1, width)
    id_type = {name: table.schema[name].dataType.simpleString() for table, name in ((asked, "asked_id"), (known, "known_id"))}
    if not drawn:
        return spark.createDataFrame([], f"asked_id {id_type['asked_id']}, rank int, known_id {id_type['known_id']}, distance double")

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Batches small enough to hold all distances to the centres, with those."""
        step = max(1, CELLS // len(centres))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                yield part, distances(vector_matrix(part, "features", width)[0], centres)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, apart in parts(batches):
            columns = [*part.columns, pa.array(apart.argmin(axis=1), pa.int32()), pa.array(apart.min(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, ["known_id", "features", "block", "apart"])

    placed = cut_lineage(known.mapInArrow(place, f"known_id {id_type['known_id']}, features array<double>, block int, apart double"))
    # One row for each centre.
    rings = placed.groupBy("block").agg(F.min("apart").alias("low"), F.max("apart").alias("high")).collect()
    low, high = np.full(len(centres), np.inf), np.zeros(len(centres))
    for r in rings:
        low[r.block], high[r.block] = r.low, r.high

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, apart in parts(batches):
            limit = np.partition(apart, k - 1, axis=1)[:, k - 1 : k] if len(centres) >= k else np.inf
            with np.errstate(invalid="ignore"):
                least = np.maximum(apart - high, low - apart) - 1e-9 * (1 + apart)
            # Written so that a bound that is no number rules nothing out.
            row, block = np.nonzero(~(least > limit))
            yield pa.RecordBatch.from_arrays([*part.take(pa.array(row)).columns, pa.array(block, pa.int32())], ["asked_id", "features", "block"])

    def compare(asked_rows: pa.Table, known_rows: pa.Table) -> pa.Table:
        found = {"asked_id": [], "known_id": [], "distance": []}
        if asked_rows.num_rows and known_rows.num_rows:
            one = lambda table: table.combine_chunks().to_batches()[0]
            ours, theirs = one(asked_rows), one(known_rows.sort_by("known_id"))
            x, y = (vector_matrix(b, "features", width)[0] for b in (ours, theirs))
            step = max(1, CELLS // len(y))
            for at in range(0, len(x), step):
                apart = distances(x[at : at + step], y)
                best = np.argsort(apart, axis=1, kind="stable")[:, :k]
                found["asked_id"].append(ours.column("asked_id").take(pa.array(np.repeat(np.arange(at, at + len(best)), best.shape[1]))))
                found["known_id"].append(theirs.column("known_id").take(pa.array(best.ravel())))
                found["distance"].append(pa.array(np.take_along_axis(apart, best, axis=1).ravel()))
        kinds = [asked_rows.schema.field("asked_id").type, known_rows.schema.field("known_id").type, pa.float64()]
        return pa.table([pa.chunked_array(c, kind) for c, kind in zip(found.values(), kinds)], list(found))

    routed = cut_lineage(asked.select("asked_id", "features").mapInArrow(route, f"asked_id {id_type['asked_id']}, features array<double>, block int"))
    # A block that many rows ask for is copied to several tasks.
    slices = F.broadcast(routed.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / SLICE_ROWS).cast("int").alias("slices")))
    left = routed.join(slices, "block").withColumn("slice", F.pmod(F.xxhash64("asked_id"), F.col("slices")).cast("int"))
    right = placed.join(slices, "block").withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    group = lambda table, key: table.select("block", "slice", key, "features").groupBy("block", "slice")
    found = group(left, "asked_id").cogroup(group(right, "known_id")).applyInArrow(
        compare, f"asked_id {id_type['asked_id']}, known_id {id_type['known_id']}, distance double"
    )
    best = found.groupBy("asked_id").agg(F.slice(F.array_sort(F.collect_list(F.struct("distance", "known_id"))), 1, k).alias("best"))
    ranked = best.select("asked_id", F.posexplode("best").alias("place", "near"))
    return ranked.select("asked_id", (F.col("place") + 1).alias("rank"), "near.known_id", "near.distance")

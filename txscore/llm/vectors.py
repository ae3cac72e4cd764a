"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors closer than ``eps`` have a cosine above the threshold. They are
rotated to their principal directions and sorted by the cells of a grid of
width ``eps`` over the leading ones. Runs of the sorted sequence become blocks
with a bounding box. Starting from the whole sequence, pairs of intervals are
split again and again, and pairs whose boxes are further apart than ``eps`` are
dropped with all that they hold. Only the block pairs that remain are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txscore.llm.common import connected_components, lookup
from txscore.session import cut_lineage

LEADING = 8
BLOCK = 8192
FANOUT = 8
# Directions whose products bound the cosine of a pair before it is computed in full.
SKETCH = 24
ROUNDING = 1e-5  # more than single precision can lose in such a product
BYTES = {"float": "<f4", "double": "<f8"}


def unit(x: np.ndarray) -> np.ndarray:
    """Rows as unit vectors in double precision."""
    x = x.astype(np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # squares of tiny or huge components stay in range
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long vectors, one a row."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def principal_directions(classes: DataFrame, dims: int) -> np.ndarray:
    """The principal directions of all vectors, one a column, the leading first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            if batch.num_rows:
                x = unit(matrix(batch.column("embedding")))
                total += x.T @ x
        i, j = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total.ravel())], ["i", "j", "v"])

    moments = np.zeros((dims, dims))
    for r in classes.select("embedding").mapInArrow(run, "i bigint, j bigint, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).collect():
        moments[r.i, r.j] = r.v
    return np.linalg.eigh(moments)[1][:, ::-1]


def sorted_blocks(classes: DataFrame, axes: np.ndarray, eps: float, number: str) -> DataFrame:
    """``block, reps, counts, vectors, low, high``: runs of the grid order, numbered from 0.

    All but the last hold ``BLOCK`` vectors, however many tasks sort them.
    ``number`` is the type of the components.
    """
    axes = axes[:, :LEADING]

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cell = np.floor(unit(matrix(batch.column("embedding"))) @ axes / eps).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(cell), pa.list_(pa.int32()))], [*batch.schema.names, "cell"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, n = TaskContext.get().partitionId(), 0
        for batch in batches:
            places = pa.array(np.arange(n, n + batch.num_rows))
            n += batch.num_rows
            yield pa.RecordBatch.from_arrays([pa.array(np.full(batch.num_rows, part)), places, *batch.columns], ["part", "place", *batch.schema.names])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                x = matrix(batch.column("vectors")[k].values)
                near = unit(x) @ axes
                packed = [pa.array([x.astype(BYTES[number]).tobytes()]), pa.array([near.min(axis=0).tolist()]), pa.array([near.max(axis=0).tolist()])]
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(k, 1) for c in ("block", "reps", "counts")), *packed], ["block", "reps", "counts", "vectors", "low", "high"])

    row = f"rep bigint, n bigint, embedding array<{number}>"
    ordered = classes.select("rep", "n", "embedding").mapInArrow(cells, f"{row}, cell array<int>")
    ordered = ordered.repartitionByRange("cell", "rep").sortWithinPartitions("cell", "rep").drop("cell")
    placed = cut_lineage(ordered.mapInArrow(place, f"part bigint, place bigint, {row}"))
    # One narrow row for each task of the sort.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("part").agg(F.count(F.lit(1)).alias("size")).select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    numbered = placed.join(F.broadcast(before), "part").withColumn("block", F.floor((F.col("before") + F.col("place")) / BLOCK))
    runs = numbered.groupBy("block").agg(F.collect_list("rep").alias("reps"), F.collect_list("n").alias("counts"), F.collect_list("embedding").alias("vectors"))
    return runs.mapInArrow(pack, "block bigint, reps array<bigint>, counts array<bigint>, vectors binary, low array<double>, high array<double>")


def close_blocks(blocks: DataFrame, eps: float) -> DataFrame:
    """``a, b``: pairs of blocks, ``a <= b``, whose boxes are at most ``eps`` apart."""
    boxes = cut_lineage(blocks.select(F.col("block").alias("node"), "low", "high"))
    levels = [boxes]
    while levels[-1].count() > 1:
        side = lambda f, c: F.array(*[f(F.col(c)[i]) for i in range(LEADING)])
        up = levels[-1].groupBy(F.floor(F.col("node") / FANOUT).alias("node"))
        levels.append(cut_lineage(up.agg(side(F.min, "low").alias("low"), side(F.max, "high").alias("high"))))
    pairs = levels[-1].select(F.col("node").alias("a"), F.col("node").alias("b"))
    gap = F.zip_with(F.zip_with("low_a", "high_b", lambda x, y: x - y), F.zip_with("low_b", "high_a", lambda x, y: x - y), lambda x, y: F.greatest(x, y, F.lit(0.0)))
    apart = F.aggregate(gap, F.lit(0.0), lambda s, g: s + F.coalesce(g * g, F.lit(0.0)))
    for level in reversed(levels[:-1]):
        child = lambda name: level.select(F.floor(F.col("node") / FANOUT).alias(name), F.col("node").alias(f"{name}_"), F.col("low").alias(f"low_{name}"), F.col("high").alias(f"high_{name}"))
        below = pairs.join(child("a"), "a").join(child("b"), "b").where(F.col("a_") <= F.col("b_"))
        pairs = below.where(apart <= eps * eps * 1.0001).select(F.col("a_").alias("a"), F.col("b_").alias("b"))
    return pairs


def linked(x: np.ndarray, y: np.ndarray, sketch_x: np.ndarray, sketch_y: np.ndarray, least_cosine: float) -> np.ndarray:
    """Which rows of ``x`` and ``y`` have a cosine of ``least_cosine`` or more.

    The sketches give an upper bound of each cosine, which rules out most pairs.
    """
    near = sketch_x @ sketch_y.T >= least_cosine - ROUNDING
    i, j = np.nonzero(near)
    if len(i) > near.size // 64:
        return x @ y.T >= least_cosine
    near[i, j] = np.einsum("ij,ij->i", x[i], y[j]) >= least_cosine
    return near


def spanning_links(near: np.ndarray) -> list[tuple[int, int]]:
    """Links of ``near`` that connect all rows and columns that it connects."""
    tree, todo = [], set(range(len(near)))
    while todo:
        stack = [todo.pop()]
        seen = np.zeros(near.shape[1], bool)
        while stack:
            i = stack.pop()
            new = np.flatnonzero(near[i] & ~seen)
            seen[new] = True
            tree += [(i, j) for j in new]
            if len(new) and todo:
                more = todo.intersection(np.flatnonzero(near[:, new].any(axis=1)).tolist())
                tree += [(m, new[np.argmax(near[m, new])]) for m in more]
                todo -= more
                stack += more
    return tree


def join_blocks(blocks: DataFrame, pairs: DataFrame, axes: np.ndarray, least_cosine: float, number: str) -> DataFrame:
    """``rep, other, links``: how many vectors each class links to in other
    classes, in parts, and with ``other`` enough links to connect all."""

    def sketch(x: np.ndarray) -> np.ndarray:
        # What the left-out directions add to a product is at most the product of the lengths there.
        lead = x @ axes[:, :SKETCH]
        rest = np.sqrt(np.maximum(0, 1 - (lead * lead).sum(axis=1, keepdims=True)))
        return np.hstack([lead, rest]).astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                cell = lambda name: batch.column(name)[k]
                a, b, n_a, n_b = (cell(c).values.to_numpy() for c in ("reps_a", "reps_b", "counts_a", "counts_b"))
                x, y = (unit(np.frombuffer(cell(f"vectors_{s}").as_buffer(), BYTES[number]).reshape(len(r), -1)) for s, r in (("a", a), ("b", b)))
                same = cell("a").as_py() == cell("b").as_py()
                sketch_x, sketch_y = sketch(x), sketch(y)
                near = np.empty((len(a), len(b)), bool)
                links_a, links_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
                for at in range(0, len(a), 512):
                    part = slice(at, at + 512)
                    near[part] = linked(x[part], y, sketch_x[part], sketch_y, least_cosine)
                    if same:
                        np.fill_diagonal(near[part, at:], False)
                    links_a[part] = near[part] @ n_b
                    if not same:
                        links_b += n_a[part] @ near[part]
                rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
                i, j = np.array(spanning_links(near[np.ix_(rows, columns)]), np.int64).reshape(-1, 2).T
                counted = [np.flatnonzero(links_a), np.flatnonzero(links_b)]
                reps = np.concatenate([a[counted[0]], b[counted[1]], a[rows[i]]])
                others = pa.array([None] * (len(reps) - len(i)) + b[columns[j]].tolist(), pa.int64())
                links = np.concatenate([links_a[counted[0]], links_b[counted[1]], np.zeros(len(i), np.int64)])
                yield pa.RecordBatch.from_arrays([pa.array(reps), others, pa.array(links)], ["rep", "other", "links"])

    side = lambda s: blocks.select(F.col("block").alias(s), *[F.col(c).alias(f"{c}_{s}") for c in ("reps", "counts", "vectors")])
    # Every other pair is turned round, so that each block is as often on one side as on the other.
    turned = (F.col("a") + F.col("b")) % 2 == 1
    even = pairs.select(F.when(turned, F.col("b")).otherwise(F.col("a")).alias("a"), F.when(turned, F.col("a")).otherwise(F.col("b")).alias("b"))
    return even.join(side("a"), "a").join(side("b"), "b").mapInArrow(run, "rep bigint, other bigint, links bigint")


# Numbers of classes without an id start here.
NO_ID = 1 << 62


def near_vectors(vectors: DataFrame, least_cosine: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id`` for every row of ``vectors(vec_id, embedding)``.

    Vectors are linked when their cosine in double precision is at least
    ``least_cosine``. ``n_links`` counts the other rows linked directly;
    ``component_id`` is the smallest ``vec_id`` that links lead to, itself
    included. Equal vectors are compared once and counted in full.

    Null, empty and zero vectors and those with null or non-finite components
    link with nothing, as do vectors of different lengths with each other.
    Repeated rows count as other vectors. Rows without ``vec_id`` count as
    links of others and take part in groups, but never name one. Ids must be
    below 2 ** 62. An empty table gives an empty result.
    """
    eps = float(np.sqrt(max(0.0, 2 - 2 * least_cosine)))
    number = "float" if vectors.select("embedding").dtypes[0][1] == "array<float>" else "double"
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast(f"array<{number}>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("key", F.when(usable, F.col("embedding")))
    classes = rows.where(F.col("key").isNotNull()).groupBy("key").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("n"))
    # A class needs a number of its own even where no row of it has an id: one beyond all ids.
    beyond = F.shiftrightunsigned(F.xxhash64("key"), 2) + F.lit(NO_ID)
    classes = cut_lineage(classes.select(F.coalesce("first", beyond).alias("rep"), "n", F.col("key").alias("embedding")))
    found = None
    for dims in [r.d for r in classes.select(F.size("embedding").alias("d")).distinct().collect()]:
        alike = classes.where(F.size("embedding") == dims)
        axes = principal_directions(alike, dims)
        blocks = cut_lineage(sorted_blocks(alike, axes, eps, number))
        part = join_blocks(blocks, close_blocks(blocks, eps), axes, least_cosine, number)
        found = part if found is None else found.unionByName(part)
    alone = rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    if found is None:
        return alone
    found = cut_lineage(found)
    components = connected_components(found.where(F.col("other").isNotNull()).select(F.col("rep").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = classes.join(links, "rep", "left").join(components, F.col("rep") == F.col("node"), "left")
    groups = groups.where((F.col("n") > 1) | F.col("links").isNotNull())
    groups = groups.select(F.col("embedding").alias("key"), (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "rep").alias("component_id"))
    groups = groups.withColumn("component_id", F.when(F.col("component_id") < NO_ID, F.col("component_id")))
    return lookup(rows.select("vec_id", "key"), groups, "key").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))

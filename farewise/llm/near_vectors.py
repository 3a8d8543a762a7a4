"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors whose cosine reaches a threshold lie within a fixed distance, so
also within it along the directions in which the vectors differ most. Sorted by
the cells of a grid of that width on those directions, near vectors stand close
together: the sequence is cut into intervals, and two intervals are compared
only if their bounding boxes are near enough. Inside a task they are halved
again and again in the same way before any cosine is worked out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farewise.llm.components import connected_components
from farewise.llm.storage import bound_batches, materialise
from farewise.operators.ordering import with_position
from farewise.sources.tables import read_table

MIN_COSINE = 0.93
#: Grid directions, vectors in one interval, and rows below which an interval isn't halved.
GRID, INTERVAL, LEAF = 4, 1024, 128
#: Numbers in one interval of long vectors, and leading numbers of a vector that grid directions use.
INTERVAL_NUMBERS, LEADING = 1 << 20, 256
_GRID_COLUMNS = [f"p{i}" for i in range(GRID)]


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit_rows(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors scaled to length 1: their first ``width`` numbers (default: all), filled up with zeros."""
    offsets, flat = vectors.offsets.to_numpy(), vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    starts, sizes = offsets[:-1] - offsets[0], np.diff(offsets)
    power = np.frexp(np.maximum.reduceat(np.abs(flat), starts))[1]
    flat = np.ldexp(flat, np.repeat(-power, sizes))  # exact, and no square overflows
    length = np.sqrt(np.add.reduceat(np.square(flat), starts))
    width = int(sizes.max()) if width is None else width
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = flat[np.arange(len(flat)) - np.repeat(starts, sizes) < width]
    return out / length[:, None]


def leading_directions(vectors: DataFrame) -> np.ndarray:
    """Directions in which the vectors of column ``v`` vary most (columns of the result).

    Only the leading numbers of long vectors take part. Any directions give
    right links, since no projection moves two vectors apart. Every task adds up
    one matrix, and the tasks' rows are summed before they reach the driver.
    """
    width = min(vectors.agg(F.max(F.size("v"))).first()[0] or 1, LEADING)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width))
        for batch in batches:
            if len(batch):
                unit = _unit_rows(batch.column(0), width)
                total[:width] += unit.T @ unit
                total[width] += unit.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(width + 1)), pa.array(list(total))], ["i", "row"])

    sums = vectors.select("v").mapInArrow(run, "i long, row array<double>").groupBy("i").agg(
        F.array(*(F.sum(F.col("row")[j]) for j in range(width))).alias("row"))
    total = np.array([r["row"] for r in sorted(sums.collect(), key=lambda r: r["i"])] or np.zeros((width + 1, width)))
    count = max(np.trace(total[:width]), 1)
    _, directions = np.linalg.eigh(total[:width] - np.outer(total[width], total[width]) / count)
    return directions[:, ::-1][:, :GRID]


def _on_grid(classes: DataFrame, directions: np.ndarray, reach: float) -> DataFrame:
    """Add the place on each leading direction, and sort by grid cells into intervals."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = _unit_rows(batch.column(at), len(directions)) @ directions if len(batch) else np.zeros((0, GRID))
            places = np.pad(places, ((0, 0), (0, GRID - places.shape[1])))
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, places.T.copy())], [*batch.schema.names, *_GRID_COLUMNS])

    at = classes.columns.index("v")
    schema = ", ".join([f"{c} {t}" for c, t in classes.dtypes] + [f"{c} double" for c in _GRID_COLUMNS])
    placed = classes.mapInArrow(run, schema)
    cells = [F.floor(F.col(c) / reach) for c in _GRID_COLUMNS]
    ordered = with_position(placed, [F.col("grp"), F.size("v"), *cells, F.col("id")], "position", 0)
    return ordered.withColumn("interval", F.expr(
        f"position div greatest(1, least({INTERVAL}, {INTERVAL_NUMBERS} div size(v)))")).drop("position")


def _near_intervals(rows: DataFrame, reach: float) -> DataFrame:
    """Pairs (grp, width, a, b) of intervals whose boxes come within ``reach``, a <= b."""
    ends = [f(c).alias(f"{name}_{c}") for c in _GRID_COLUMNS for name, f in (("low", F.min), ("high", F.max))]
    boxes = materialise(rows.groupBy("grp", F.size("v").alias("width"), "interval").agg(*ends), "boxes")
    first, last = (F.floor(F.col(f"{name}_p0") / reach) for name in ("low", "high"))
    left = boxes.withColumn("cell", F.explode(F.sequence(first - 1, last + 1))).alias("l")
    right = boxes.withColumn("cell", F.explode(F.sequence(first, last))).alias("r")
    apart = sum((F.greatest(F.col(f"l.low_{c}") - F.col(f"r.high_{c}"), F.col(f"r.low_{c}") - F.col(f"l.high_{c}"), F.lit(0.0)) ** 2
                 for c in _GRID_COLUMNS), F.lit(0.0))
    return (left.join(right, ["grp", "width", "cell"])
            .where((F.col("l.interval") <= F.col("r.interval")) & (apart <= reach * reach))
            .select("grp", "width", F.col("l.interval").alias("a"), F.col("r.interval").alias("b")).distinct())


def _near_pairs(a: np.ndarray, b: np.ndarray, places_a: np.ndarray, places_b: np.ndarray,
                least: float, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of near vectors, halving the longer side until both are short."""
    todo = [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        pa_, pb = places_a[a0:a1], places_b[b0:b1]
        gap = np.maximum(np.maximum(pa_.min(0) - pb.max(0), pb.min(0) - pa_.max(0)), 0)
        if gap @ gap > reach * reach:
            continue
        if max(a1 - a0, b1 - b0) <= LEAF:
            i, j = np.nonzero(a[a0:a1] @ b[b0:b1].T >= least)
            yield i + a0, j + b0
        elif a1 - a0 >= b1 - b0:
            todo += [(a0, (a0 + a1) // 2, b0, b1), ((a0 + a1) // 2, a1, b0, b1)]
        else:
            todo += [(a0, a1, b0, (b0 + b1) // 2), (a0, a1, (b0 + b1) // 2, b1)]


def _joined(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes the least node that the links i-j reach."""
    least = np.arange(size)
    while True:
        low = np.minimum(least[i], least[j])
        after = least.copy()
        for ends in (i, j, least[i], least[j]):
            np.minimum.at(after, ends, low)
        after = after[after]
        if (after == least).all():
            return least
        least = after


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, id_col: str = "vec_id",
                 vector_col: str = "embedding", group_col: str = "label") -> DataFrame:
    """One row per vector: id, n_links, component_id, kept.

    Vectors link when their groups are equal, their lengths are equal and their
    cosine is at least ``min_cosine``, in double precision. ``n_links`` counts the
    others linked directly, ``component_id`` is the smallest id reached, and one
    vector of each component is kept. Null, zero and non-finite vectors, and
    those without a group, link with nothing. Equal vectors are compared once and
    counted as often as they occur. Rows without an id link with nothing and have
    no component. Ids are integers; other columns are ignored.
    """
    spark = vectors.sparkSession
    bound_batches(spark)
    reach = math.sqrt(2 - 2 * min_cosine) + 1e-9
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(group_col).alias("grp"), F.col(vector_col).alias("v"))
    usable = rows.where(F.col("id").isNotNull() & F.col("grp").isNotNull() & _usable(F.col("v")))
    classes = materialise(usable.groupBy("grp", "v").agg(F.min("id").alias("id"), F.count("*").alias("n")), "vector-classes")
    repeated = materialise(classes.where("n > 1").withColumnRenamed("id", "node"), "repeated-vectors")
    copies = materialise(usable.join(repeated, ["grp", "v"]).groupBy("id").agg(F.min("node").alias("node"), F.first("n").alias("n")), "copies")
    ordered = _on_grid(classes, leading_directions(classes), reach)
    pairs = materialise(_near_intervals(ordered, reach), "interval-pairs")
    sides = pairs.select("a", "b", "grp", "width", F.explode(F.array_distinct(F.array("a", "b"))).alias("interval"))
    tasks = ordered.withColumn("width", F.size("v")).join(sides, ["grp", "width", "interval"])

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("interval", "ascending"), *((c, "ascending") for c in _GRID_COLUMNS)])
        ids, n, interval = (table[c].to_numpy() for c in ("id", "n", "interval"))
        unit = _unit_rows(table["v"].combine_chunks())
        places = np.column_stack([table[c].to_numpy() for c in _GRID_COLUMNS])
        alone = interval[0] == interval[-1]
        cut = 0 if alone else int(np.searchsorted(interval, interval[-1]))
        left = slice(0, len(ids) if alone else cut)
        found = list(_near_pairs(unit[left], unit[cut:], places[left], places[cut:], min_cosine, reach))
        i, j = (np.concatenate([f[k] for f in found] or [np.zeros(0, np.int64)]) for k in (0, 1))
        j = j + cut
        i, j = i[i != j], j[i != j]
        links = np.bincount(i, weights=n[j], minlength=len(ids))
        if not alone:
            links += np.bincount(j, weights=n[i], minlength=len(ids))
        linked = links > 0
        return pa.table({"id": ids[linked], "links": links[linked].astype(np.int64), "to": ids[_joined(len(ids), i, j)][linked]})

    links = materialise(tasks.select("a", "b", "grp", "width", "id", "n", "v", "interval", *_GRID_COLUMNS)
                        .groupBy("a", "b", "grp", "width").applyInArrow(compare, "id long, links long, to long"), "vector-links")
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("to").alias("b")))
    totals = links.groupBy("id").agg(F.sum("links").alias("links")).withColumnRenamed("id", "node")
    linked = materialise(totals.join(groups, "node", "full"), "linked-vectors")
    node = F.coalesce("node", "id")
    return (rows.select("id").join(copies, "id", "left").withColumn("node", node).join(linked, "node", "left")
            .withColumn("component_id", F.coalesce("component", "node"))
            .select(F.col("id").alias(id_col), (F.coalesce("links", F.lit(0)) + F.coalesce("n", F.lit(1)) - 1).alias("n_links"),
                    "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept")))


def near_vectors_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate embeddings within each label: links, component and the one to keep."""
    return link_vectors(read_table(spark, sf_dir, "embeddings"))

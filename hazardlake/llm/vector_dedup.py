"""Near-copies among vectors by an epsilon grid order join.

Unit vectors with cosine c are sqrt(2 - 2c) apart. The vectors are sorted by label and by
their grid cells on the leading principal directions, with cells as wide as that distance,
and cut into blocks. Intervals of the sequence are joined recursively: two intervals whose
bounding boxes are farther apart than the distance hold no links and are left out, others
are split further, down to blocks, which are compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.llm.components import components
from hazardlake.llm.jaccard_join import spanning_links
from hazardlake.llm.tables import Workspace
from hazardlake.llm.vectors import is_usable, joined, matrix, sample, vector_sizes

MIN_COSINE = 0.93
# Vectors that the principal directions are taken from; others would only skip less.
SAMPLE_VECTORS = 10_000
DIRECTIONS = 4
BLOCK_VECTORS = 2048
_SPLIT = 8
_ROUNDING = 1e-9


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_directions(rows: np.ndarray, most: int = DIRECTIONS) -> np.ndarray:
    """Orthonormal directions of greatest spread, one in each column."""
    unit = _unit(rows)
    _, directions = np.linalg.eigh(np.cov(unit, rowvar=False).reshape(unit.shape[1], -1))
    return directions[:, ::-1][:, :most]


def _place(directions: np.ndarray, width: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = np.floor(_unit(matrix(batch["v"])) @ directions / width).astype(np.int32)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(cells.reshape(-1)), cells.shape[1]).cast(pa.list_(pa.int32()))
                yield batch.append_column("cells", lists)

    return run


def _blocks(directions: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for number, block in enumerate(joined(batches, BLOCK_VECTORS)):
            at = _unit(matrix(block["v"].chunk(0))) @ directions
            label = block["label"].to_numpy().astype(np.float64)
            boxes = [[label.min(), *at.min(axis=0)], [label.max(), *at.max(axis=0)]]
            arrays = [pa.array([x], pa.int32()) for x in (part, number)]
            arrays += [pa.array([x], pa.list_(pa.float64())) for x in boxes]
            names = ["id", "h", "copies", "label", "v"]
            struct = pa.StructArray.from_arrays([block[c].chunk(0) for c in names], names)
            arrays.append(pa.ListArray.from_arrays(pa.array([0, len(struct)], pa.int32()), struct))
            yield pa.RecordBatch.from_arrays(arrays, ["part", "block", "low", "high", "rows"])

    return run


def near_blocks(blocks: DataFrame, distance: float) -> DataFrame:
    """Pairs of blocks (a <= b) whose bounding boxes come within ``distance``.

    The first coordinate is the label, which must overlap.
    """
    boxes = blocks.select("part", "block", "low", "high")
    last = boxes.agg(F.max("part")).first()[0] or 0
    sizes = [_SPLIT**k for k in range(math.ceil(math.log(last + 1, _SPLIT)) + 1)] if last else [1]
    # Each level's intervals, from the whole sequence down to single partitions and blocks.
    levels = [F.struct(F.floor(F.col("part") / size).cast("int").alias("p"), F.lit(-1).alias("b")) for size in reversed(sizes)]
    levels.append(F.struct(F.col("part").alias("p"), F.col("block").alias("b")))
    pairs = None
    for depth, own in enumerate(levels):
        above = levels[depth - 1] if depth else F.lit(0)
        width = DIRECTIONS + 1
        level = boxes.select(own.alias("own"), above.alias("above"), "low", "high").groupBy("own", "above").agg(
            F.array(*[F.min(F.col("low")[i]) for i in range(width)]).alias("low"),
            F.array(*[F.max(F.col("high")[i]) for i in range(width)]).alias("high"),
        )
        left, right = (level.select(*[F.col(c).alias(f"{c}_{s}") for c in level.columns]) for s in "ab")
        if pairs is None:
            joined_pairs = left.join(right, F.col("above_a") == F.col("above_b"))
        else:
            joined_pairs = pairs.join(left, "above_a").join(right, "above_b")
        gaps = F.zip_with(
            F.zip_with("low_a", "high_b", lambda x, y: x - y), F.zip_with("low_b", "high_a", lambda x, y: x - y), lambda x, y: F.greatest(x, y, F.lit(0.0))
        )
        far = F.aggregate(F.slice(gaps, 2, width), F.lit(0.0), lambda total, x: total + x * x)
        near = joined_pairs.where((F.col("own_a") <= F.col("own_b")) & (gaps[0] == 0) & (far <= distance * distance))
        pairs = near.select(F.col("own_a").alias("above_a"), F.col("own_b").alias("above_b"))
    return pairs.select(F.col("above_a").alias("a"), F.col("above_b").alias("b"))


LINKS = "id long, h long, links long, to_id long, to_h long"


def _compare(least: float):
    def rows(cell: pa.Array) -> tuple[pa.StructArray, np.ndarray, np.ndarray, np.ndarray]:
        struct = cell.flatten()
        vectors = matrix(struct.field("v"))
        return struct, vectors, np.linalg.norm(vectors, axis=1), struct.field("label").to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                a, va, na, la = rows(batch["rows_a"].slice(i, 1))
                b, vb, nb, lb = rows(batch["rows_b"].slice(i, 1))
                same = batch["same"][i].as_py()
                linked = (va @ vb.T >= least * na[:, None] * nb[None, :]) & (la[:, None] == lb[None, :])
                if same:
                    linked |= linked.T
                    np.fill_diagonal(linked, False)
                count = [linked @ b.field("copies").to_numpy(), a.field("copies").to_numpy() @ linked]
                found = [np.flatnonzero(c) for c in count]
                if same:
                    nodes, links, total = a.take(pa.array(found[0])), linked[np.ix_(found[0], found[0])], count[0][found[0]]
                else:
                    nodes = pa.concat_arrays([a.take(pa.array(found[0])), b.take(pa.array(found[1]))])
                    total = np.concatenate((count[0][found[0]], count[1][found[1]]))
                    cross, m = linked[np.ix_(*found)], len(found[0])
                    links = np.zeros((len(total), len(total)), bool)
                    links[:m, m:], links[m:, :m] = cross, cross.T
                if not len(total):
                    continue
                to = np.arange(len(total))
                root, member = spanning_links(links)
                to[member] = root
                ids, h = nodes.field("id"), nodes.field("h")
                yield pa.RecordBatch.from_arrays([ids, h, pa.array(total, pa.int64()), ids.take(pa.array(to)), h.take(pa.array(to))], ["id", "h", "links", "to_id", "to_h"])

    return run


def link_near_vectors(vectors: DataFrame, least: float = MIN_COSINE) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least``.

    ``vectors`` needs ``vec_id`` (long), ``embedding`` (numbers) and ``label`` (integer);
    other columns are ignored. Vectors that are null, zero, hold a null or non-finite
    component link with nothing, and neither do rows without a label; vectors with different
    numbers of components are not compared. Equal vectors of one label are compared once and
    counted as often as they occur.

    Returns a row per row: vec_id, n_links (other rows linked directly), component_id (the
    smallest vec_id reachable by links) and kept (vec_id = component_id).
    """
    space = Workspace(vectors.sparkSession, "vector_links")
    rows = vectors.select("vec_id", "label", F.col("embedding").alias("v"))
    usable = rows.where(is_usable(F.col("v")) & F.col("label").isNotNull())
    classes = usable.groupBy("label", "v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    classes = space.save(classes.withColumn("h", F.xxhash64("label", "v")), "classes")
    alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    named = [_link_classes(classes.where(F.size("v") == size), size, least) for size in vector_sizes(classes, "v")]
    if not named:
        return alone
    out = rows.join(reduce(DataFrame.unionByName, named), ["label", "v"], "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def _link_classes(classes: DataFrame, size: int, least: float) -> DataFrame:
    """Links and component of each distinct vector (and label) of ``size`` components."""
    space = Workspace(classes.sparkSession, "vector_links")
    known = sample(classes, "v", SAMPLE_VECTORS)
    distance = math.sqrt(max(0.0, 2 - 2 * least)) + _ROUNDING
    directions = principal_directions(known) if len(known) > 1 else np.eye(size)[:, :DIRECTIONS]
    if directions.shape[1] < DIRECTIONS:
        directions = np.pad(directions, ((0, 0), (0, DIRECTIONS - directions.shape[1])))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in classes.schema.fields)
    order = ["label", *[F.col("cells")[i] for i in range(DIRECTIONS)], "h", "id"]
    placed = classes.mapInArrow(_place(directions, distance), f"{schema}, cells array<int>")
    placed = placed.repartitionByRange(*order).sortWithinPartitions(*order).drop("cells")
    kinds = dict(classes.dtypes)
    item = f"struct<id:bigint,h:bigint,copies:bigint,label:{kinds['label']},v:{kinds['v']}>"
    blocks = placed.mapInArrow(_blocks(directions), f"part int, block int, low array<double>, high array<double>, rows array<{item}>")
    blocks = space.save(blocks, "blocks")
    pairs = space.save(near_blocks(blocks, distance), "pairs")
    held = blocks.select(F.struct(F.col("part").alias("p"), F.col("block").alias("b")).alias("at"), "rows")
    left, right = held.toDF("a", "rows_a"), held.toDF("b", "rows_b")
    met = pairs.join(left, "a").join(right, "b").select((F.col("a") == F.col("b")).alias("same"), "rows_a", "rows_b")
    found = space.save(met.mapInArrow(_compare(least), LINKS), "found")
    node, to = F.struct("id", "h"), F.struct(F.col("to_id").alias("id"), F.col("to_h").alias("h"))
    parts = components(found.select(node.alias("a"), to.alias("b")), space)
    count = found.groupBy("id", "h").agg(F.sum("links").alias("links"))
    parts = parts.select(F.col("node.id").alias("id"), F.col("node.h").alias("h"), F.col("component.id").alias("component_id"))
    return classes.join(count, ["id", "h"], "left").join(parts, ["id", "h"], "left").select(
        "label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )

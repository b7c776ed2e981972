"""Near-duplicate vectors by an epsilon grid order join."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finlens.llm.components import connected_components
from finlens.llm.scratch import stored

# Unit vectors are sorted by the grid cells of this many leading principal dimensions ...
GRID_DIMENSIONS = 4
# ... and intervals of the sequence are bounded by boxes in this many.
BOX_DIMENSIONS = 12
# Vectors from which the principal dimensions are taken; any directions give right results, good ones skip more blocks.
SAMPLE_VECTORS = 10_000
BLOCK_VECTORS = 512
# Intervals joined into one at each level above the blocks.
FAN_OUT = 8


def principal_dimensions(vectors: DataFrame, sample: int = SAMPLE_VECTORS) -> np.ndarray:
    """Leading principal directions of a bounded sample of ``embedding``, chosen by a hash of ``vec_id``."""
    rows = [r[0] for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("embedding").collect()]
    if not rows:
        return np.zeros((0, BOX_DIMENSIONS))
    lengths = np.array([len(r) for r in rows])
    common = np.bincount(lengths).argmax()
    units = np.array([r for r in rows if len(r) == common], np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    _, directions = np.linalg.eigh(np.cov(units.T, bias=True).reshape(common, common) if len(units) > 1 else np.eye(common))
    return directions[:, ::-1][:, :BOX_DIMENSIONS]


def _units(column: pa.Array) -> list[np.ndarray]:
    found = []
    for values in column:
        vector = values.values.to_numpy(zero_copy_only=False).astype(np.float64)
        found.append(vector / np.linalg.norm(vector))
    return found


def grid_blocks(vectors: DataFrame, threshold: float) -> DataFrame:
    """The vectors of each ``space`` in epsilon grid order, cut into blocks of at most 512.

    Columns: ``space``, ``number`` (place in the space's sequence), ``ids``,
    ``weights``, ``units`` (matrix, binary), ``low`` and ``high`` (bounding box).
    """
    directions = principal_dimensions(vectors)
    width = math.sqrt(2 - 2 * threshold)
    size = directions.shape[1]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _units(batch.column(3))
            # A vector of another length than most stands at the origin: less is skipped for it, nothing is lost.
            places = np.array([u @ directions if len(u) == len(directions) else np.zeros(size) for u in units]).reshape(len(batch), size)
            cells = np.floor(places[:, :GRID_DIMENSIONS] / width).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([u.tobytes() for u in units], pa.binary()), pa.array(cells.tolist(), pa.list_(pa.int64())), pa.array(places.tolist(), pa.list_(pa.float64()))],
                names=["space", "vec_id", "weight", "unit", "cells", "place"],
            )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            part = batch.column(0).to_pylist()
            spaces = batch.column(1).to_pylist()
            first = 0
            while first < len(batch):
                end = first + 1
                while end < min(len(batch), first + BLOCK_VECTORS) and spaces[end] == spaces[first]:
                    end += 1
                rows = batch.slice(first, end - first)
                places = np.array(rows.column(5).to_pylist()).reshape(end - first, -1)
                values = [[spaces[first]], [part[first]], [number], [rows.column(2)], [rows.column(3)], [b"".join(rows.column(4).to_pylist())], [places.min(axis=0)], [places.max(axis=0)]]
                kinds = [pa.string(), pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.float64()), pa.list_(pa.float64())]
                yield pa.RecordBatch.from_arrays([pa.array([v.to_pylist() if isinstance(v, pa.Array) else v for v in value], kind) for value, kind in zip(values, kinds, strict=True)], names=["space", "part", "piece", "ids", "weights", "units", "low", "high"])
                number += 1
                first = end

    placed = vectors.select("space", "vec_id", "weight", "embedding").mapInArrow(
        project, "space string, vec_id long, weight long, unit binary, cells array<long>, place array<double>"
    )
    ordered = stored(placed).repartitionByRange("space", "cells", "vec_id").sortWithinPartitions("space", "cells", "vec_id")
    blocks = ordered.select(F.spark_partition_id().alias("part"), "space", "vec_id", "weight", "unit", "place").mapInArrow(
        cut, "space string, part int, piece int, ids array<long>, weights array<long>, units binary, low array<double>, high array<double>"
    )
    blocks = stored(blocks)
    numbered = blocks.select("part", "piece", (F.row_number().over(Window.partitionBy("space").orderBy("part", "piece")) - 1).cast("long").alias("number"))
    return blocks.join(numbered, ["part", "piece"]).drop("part", "piece")


def close_blocks(blocks: DataFrame, threshold: float) -> DataFrame:
    """Pairs of blocks (``space``, ``left`` <= ``right``) that may hold similar vectors.

    Works down from the whole sequence of each space: a pair of intervals is
    split into pairs of their parts, and pairs whose boxes are further apart
    than vectors of that cosine can be are dropped with all they contain.
    """
    levels = [blocks.select("space", F.col("number").alias("at"), "low", "high")]
    top = blocks.agg(F.max("number")).first()[0] or 0

    width = blocks.select(F.max(F.size("low"))).first()[0] or 0
    while top > 0:
        parent = levels[-1].groupBy("space", F.expr(f"at div {FAN_OUT}").alias("at"))
        levels.append(stored(parent.agg(*[F.array(*[side(F.element_at(name, i + 1)) for i in range(width)]).alias(name) for name, side in (("low", F.min), ("high", F.max))])))
        top //= FAN_OUT
    pairs = levels[-1].select("space", F.col("at").alias("left"), F.col("at").alias("right"))
    gap = F.zip_with(F.zip_with("l_low", "r_high", lambda a, b: a - b), F.zip_with("r_low", "l_high", lambda a, b: a - b), lambda a, b: F.greatest(a, b, F.lit(0.0)))
    apart = F.aggregate(gap, F.lit(0.0), lambda total, x: total + x * x)
    for level in reversed(levels[:-1]):
        parts = level.withColumn("parent", F.expr(f"at div {FAN_OUT}"))
        left = parts.select("space", F.col("parent").alias("left"), F.col("at").alias("l"), F.col("low").alias("l_low"), F.col("high").alias("l_high"))
        right = parts.select("space", F.col("parent").alias("right"), F.col("at").alias("r"), F.col("low").alias("r_low"), F.col("high").alias("r_high"))
        # A little is allowed for rounding.
        near = pairs.join(left, ["space", "left"]).join(right, ["space", "right"]).filter((F.col("l") <= F.col("r")) & (apart <= 2 - 2 * threshold + 1e-9))
        pairs = near.select("space", F.col("l").alias("left"), F.col("r").alias("right"))
    return pairs


def _lowest_linked(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the rows and columns of a matrix of links: the smallest id each can reach within it."""
    highest = np.iinfo(np.int64).max
    while True:
        new_right = np.minimum(right, np.where(linked, left[:, None], highest).min(axis=0))
        new_left = np.minimum(left, np.where(linked, new_right[None, :], highest).min(axis=1))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def link_blocks(pairs: DataFrame, threshold: float) -> DataFrame:
    """Compares all vectors of each pair of blocks.

    Returns, for each vector with a link in a pair, ``vec_id``, ``links`` (weight
    of the vectors it links with) and ``root`` (the smallest vector it reaches
    within the pair): never more rows than vectors, however many links.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                same = batch.column(0)[row].as_py()
                ids = [batch.column(c)[row].values.to_numpy() for c in (1, 4)]
                weights = [batch.column(c)[row].values.to_numpy() for c in (2, 5)]
                units = [np.frombuffer(batch.column(c)[row].as_buffer(), np.float64).reshape(len(i), -1) for c, i in zip((3, 6), ids, strict=True)]
                linked = units[0] @ units[1].T >= threshold
                if same:
                    np.fill_diagonal(linked, False)
                if not linked.any():
                    continue
                roots = _lowest_linked(linked, *ids)
                found = [(ids[0], linked @ weights[1], roots[0])]
                if not same:
                    found.append((ids[1], weights[0] @ linked, roots[1]))
                for vec_ids, links, root in found:
                    has = links > 0
                    yield pa.RecordBatch.from_arrays([pa.array(vec_ids[has]), pa.array(links[has]), pa.array(root[has])], names=["vec_id", "links", "root"])

    return pairs.mapInArrow(run, "vec_id long, links long, root long")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Links vectors of equal ``label`` whose cosine is at least ``threshold``.

    ``vectors`` has ``vec_id``, ``embedding`` (array) and ``label``. Equal vectors
    are compared as one, with their number as weight. Returns one row per row:
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the
    smallest ``vec_id`` reachable over links, itself included) and ``kept``
    (``vec_id`` is ``component_id``). Null labels, null or zero vectors and ones
    with a null or non-finite component link with nothing; nor do vectors of
    different length. Other columns are ignored.
    """
    valid = (
        F.col("label").isNotNull() & F.col("vec_id").isNotNull()
        & F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
        & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False))
    )
    space = F.when(valid, F.concat_ws(":", F.col("label").cast("string"), F.size("embedding").cast("string")))
    rows = vectors.select("vec_id", "embedding", space.alias("space"))
    groups = stored(rows.filter("space IS NOT NULL").groupBy("space", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("weight")))

    blocks = stored(grid_blocks(groups.withColumnRenamed("first_id", "vec_id"), threshold))
    pairs = close_blocks(blocks, threshold)
    sides = [blocks.select("space", F.col("number").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in ("ids", "weights", "units")]) for side in ("left", "right")]
    loaded = pairs.join(sides[0], ["space", "left"]).join(sides[1], ["space", "right"])
    found = stored(link_blocks(loaded.select((F.col("left") == F.col("right")).alias("same"), *[f"{side}_{c}" for side in ("left", "right") for c in ("ids", "weights", "units")]), threshold))

    links = found.groupBy("vec_id").agg(F.sum("links").alias("links")).withColumnRenamed("vec_id", "first_id")
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "first_id")
    known = groups.join(links, "first_id", "left").join(components, "first_id", "left")
    known = known.select("space", "embedding", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "first_id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(known, ["space", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")
    )

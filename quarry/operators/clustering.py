"""Lloyd's k-means run separately within every group, as a loop of Spark jobs.

Equal points are one row with a count. They are checkpointed once; each round every task adds up
the points nearest to each centre, and only those sums reach the driver, which moves the centres.
So the driver holds groups x clusters centres, whatever the number of points, and a group may hold
any share of them. Where groups are many and each is small (the pixels of a photo), cluster each
inside the task that holds it instead.

Dimensions listed in ``floor_dims`` move to the floor of their mean; the others move to the mean.
A centre with no points stays where it is. Distance is the weighted Euclidean distance; ties go to
the lowest cluster number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import checkpoint_root

def _squared_distance(point: list, centre, dims: list[str], weights: dict[str, float]):
    total = None
    for d, p in zip(dims, point):
        term = F.pow(p - centre[d], 2) * F.lit(float(weights.get(d, 1.0)))
        total = term if total is None else total + term
    return total


def nearest(points: DataFrame, centres: DataFrame, group: list[str], dims: list[str],
            weights: dict[str, float] | None = None, point_dims: list[str] | None = None) -> DataFrame:
    """Add cluster and d2 (weighted squared distance) of the nearest centre of the point's group."""
    packed = centres.groupBy(*group).agg(
        F.collect_list(F.struct(F.col("cluster"), *[F.col(d).cast("double").alias(d) for d in dims])).alias("_centres"))
    return nearest_packed(points, packed, group, dims, weights, point_dims)


def nearest_packed(points: DataFrame, packed: DataFrame, group: list[str], dims: list[str],
                   weights: dict[str, float] | None = None, point_dims: list[str] | None = None) -> DataFrame:
    """``nearest`` with centres already packed: group..., _centres array<struct<cluster, dims...>>."""
    weights = weights or {}
    point_dims = point_dims or dims
    joined = points.join(packed, group)
    pts = [F.col(p).cast("double") for p in point_dims]
    scored = F.transform("_centres", lambda c: F.struct(
        _squared_distance(pts, c, dims, weights).alias("d2"), c["cluster"].alias("cluster")))
    best = F.array_min(scored)
    return joined.withColumn("_best", best).select(
        *points.columns, F.col("_best.cluster").alias("cluster"), F.col("_best.d2").alias("d2"))


def _assigned_sums(centres: np.ndarray, point_weights: np.ndarray):
    """Per batch of (place, n, dims...): the weight and the weighted coordinate sums of every centre's nearest points."""
    def run(batches):
        sums = np.zeros((*centres.shape[:2], centres.shape[2] + 1))
        for batch in batches:
            place, n = batch.column(0).to_numpy(), batch.column(1).to_numpy().astype(float)
            points = np.column_stack([batch.column(d + 2).to_numpy() for d in range(centres.shape[2])])
            near = (((points[:, None] - centres[place]) ** 2) * point_weights).sum(2)
            cell = place * centres.shape[1] + np.where(np.isnan(near), np.inf, near).argmin(1)
            for d, values in enumerate([n, *(points * n[:, None]).T]):
                sums[..., d] += np.bincount(cell, values, centres.shape[0] * centres.shape[1]).reshape(centres.shape[:2])
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([sums.ravel().tolist()])], ["part", "sums"])

    return run


def kmeans(points: DataFrame, centres: DataFrame, group: list[str], dims: list[str], weights: dict[str, float] | None = None,
           floor_dims=(), max_rounds: int = 100, count: str | None = None) -> DataFrame:
    """Final centres: group..., cluster, dims... after at most ``max_rounds`` rounds, fewer if no centre moves any more.

    ``points`` carries the group columns and the coordinates ``dims``, and in ``count`` how many equal points a row stands for;
    ``centres`` carries group..., cluster (0, 1, ...), dims.... Groups without centres are left out.
    """
    spark = points.sparkSession
    checkpoint_root(spark)
    table = centres.select(*group, F.col("cluster").cast("int").alias("cluster"), *[F.col(d).cast("double").alias(d) for d in dims])
    rows = table.collect()
    if not rows:
        return table
    places = {key: n for n, key in enumerate(dict.fromkeys(tuple(r[g] for g in group) for r in rows))}
    at = np.full((len(places), max(r["cluster"] for r in rows) + 1, len(dims)), np.nan)
    for r in rows:
        at[places[tuple(r[g] for g in group)], r["cluster"]] = [r[d] for d in dims]
    numbers = spark.createDataFrame([(*key, n) for key, n in places.items()], T.StructType([*[table.schema[g] for g in group], T.StructField("_place", T.LongType())]))
    size = F.col(count) if count else F.lit(1)
    dealt = points.join(F.broadcast(numbers), group).select("_place", size.cast("long").alias("_n"), *[F.col(d).cast("double").alias(d) for d in dims]).checkpoint()
    point_weights, floors = np.array([float((weights or {}).get(d, 1.0)) for d in dims]), np.array([d in floor_dims for d in dims])
    for _ in range(max_rounds):
        parts = dealt.mapInArrow(_assigned_sums(at, point_weights), "part long, sums array<double>").collect()
        # Added up in a fixed order, so that a repeated run moves the centres to the same places.
        sums = np.sum([r["sums"] for r in sorted(parts)], axis=0).reshape(*at.shape[:2], -1)
        held = sums[..., :1]
        mean = sums[..., 1:] / np.maximum(held, 1)
        moved = np.where(held > 0, np.where(floors, np.floor(mean), mean), at)
        if np.array_equal(moved, at, equal_nan=True):
            break
        at = moved
    return spark.createDataFrame([(*[r[g] for g in group], r["cluster"], *at[places[tuple(r[g] for g in group)], r["cluster"]].tolist()) for r in rows], table.schema)


def seed_first(distinct: DataFrame, group: list[str], dims: list[str], order: str, k: int) -> DataFrame:
    """group..., cluster, dims...: per group the first k of its ``distinct`` points in ``order`` (cluster 0..k-1).

    A per-group limited ranking takes the first k; no group is sorted whole.
    """
    from quarry.operators.ordering import first_n_per_group

    firsts = first_n_per_group(distinct, group, [order], k, name="_rank")
    return firsts.select(*group, (F.col("_rank") - 1).cast("int").alias("cluster"), *dims)

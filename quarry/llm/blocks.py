"""A stated set of query vectors against all vectors, in blocks that each fit in one task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Most vectors and most queries that meet in one task; small tables are still dealt to eight blocks.
BLOCK_ROWS = 32_768
BLOCK_QUERIES = 8_192
LEAST_BLOCKS = 8


def sound_vectors(vectors: DataFrame, id_col: str, vector_col: str, *others) -> DataFrame:
    """(id, dim, vector, ...): one row per id, without null ids and without null, empty or non-finite vectors.

    Of rows that share an id, the one with the smallest vector takes part. ``others`` are further columns.
    """
    finite = "size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    rows = vectors.select(vectors[id_col].cast("long").alias("id"), vectors[vector_col].cast("array<double>").alias("vector"), *others)
    once = rows.where("id is not null").where(finite).groupBy("id").agg(F.min(F.struct("vector", *rows.columns[2:])).alias("row"))
    return once.select("id", F.size("row.vector").alias("dim"), "row.*")


def matrix(column: pa.ChunkedArray | pa.Array, kind=np.float64) -> np.ndarray:
    """Lists of equal length as the rows of one array."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), dtype=kind).reshape(len(column), -1)


def meet(queries: DataFrame, rows: DataFrame, compare, schema: str) -> DataFrame:
    """``compare(queries, rows)`` on the Arrow tables of every block of queries and every block of rows of equal ``dim``."""
    row_blocks = max(-(-rows.count() // BLOCK_ROWS), LEAST_BLOCKS)
    query_blocks = max(-(-queries.count() // BLOCK_QUERIES), 1)

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        # Renamed to themselves: both sides may stem from one table.
        return (table.select([F.col(c).alias(c) for c in table.columns]).withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    key = ["dim", "row_block", "query_block"]
    left = dealt(queries, "query_block", query_blocks, "row_block", row_blocks)
    right = dealt(rows, "row_block", row_blocks, "query_block", query_blocks)
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(compare, schema)


def first_rows(table: DataFrame, group: list[str], score: str, tie: str, n: int) -> DataFrame:
    """The ``n`` rows of each group with the highest score, ties by the smaller ``tie``, with their ``rank`` from 1."""
    order = Window.partitionBy(*group).orderBy(F.col(score).desc(), tie)
    return table.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def top(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Positions of the ``n`` highest scores, ties by the smaller id, best first."""
    if len(scores) > n:
        near = np.flatnonzero(scores >= np.partition(scores, -n)[-n])
        return near[np.lexsort((ids[near], -scores[near]))[:n]]
    return np.lexsort((ids, -scores))

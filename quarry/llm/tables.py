"""Shared building blocks: intermediate tables and row selection by large id lists."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import work_path

#: Id lists are first matched on this many hash buckets, so the broadcast side never exceeds 2^20 rows.
ID_BUCKETS = 1 << 20
#: Rows that Spark hands to Python at a time where they hold whole texts.
TEXT_ROWS = 1000


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared checkpoint folder and read it back.

    Cuts the lineage: tasks re-run after a lost executor start from the files.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession) -> None:
    """At most 1,000 rows a batch from now on, so that batches of whole texts stay small on both sides.

    Spark reads the batch size when a job starts, so the session keeps it; a lower one is left alone.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= TEXT_ROWS:
        spark.conf.set(name, str(TEXT_ROWS))


def release_memory() -> None:
    """Give memory that this process no longer uses back to the system: Arrow's and, with the GNU C library, everything else."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def map_texts(df: DataFrame, function, schema: str) -> DataFrame:
    """``df.mapInArrow`` in small batches. Unused memory is given back after each of them, and at the end, as Python workers outlive their tasks."""
    def run(batches):
        for batch in function(batches):
            yield batch
            del batch
            pa.default_memory_pool().release_unused()
        release_memory()

    small_batches(df.sparkSession)
    return df.mapInArrow(run, schema)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _split_by_bucket(df: DataFrame, key: str, ids: DataFrame, how: str) -> DataFrame:
    bucket = lambda c: F.pmod(F.xxhash64(c.cast("long")), F.lit(ID_BUCKETS)).cast("int")
    buckets = ids.select(bucket(ids[ids.columns[0]]).alias("__bucket")).distinct()
    return df.join(F.broadcast(buckets), bucket(df[key]) == buckets["__bucket"], how)


def rows_with_ids(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in the first column of ``ids``.

    A broadcast of at most 2^20 bucket numbers drops most other rows before the exact
    semi-join, so wide rows (whole texts) are shuffled only where they may match.
    """
    near = _split_by_bucket(df, key, ids, "left_semi")
    wanted = ids.select(ids[ids.columns[0]].alias("__id"))
    return near.join(wanted, near[key] == wanted["__id"], "left_semi")


def rows_without_ids(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not in ``ids``; rows with a null key stay.

    Rows in buckets without any listed id pass straight through; only the rest is shuffled.
    """
    unwanted = ids.select(ids[ids.columns[0]].alias("__id"))
    clear = _split_by_bucket(df, key, ids, "left_anti")
    near = _split_by_bucket(df, key, ids, "left_semi")
    return clear.unionByName(near.join(unwanted, near[key] == unwanted["__id"], "left_anti"))

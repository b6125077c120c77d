"""Global row numbering and bounded per-group ranking.

``Window.orderBy`` without a partition key moves every row into one task. ``row_index``
instead range-partitions on the order keys, sorts within partitions, tags rows with
``monotonically_increasing_id`` (partition id in the upper bits, position in the lower
33), and checkpoints that table so the sampled range boundaries can never change
between the two passes. The per-partition row counts (one row per partition, a size
fixed by the partition count) give each partition its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import checkpoint_root

_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


#: Tables of one row per group are sent to every task up to this many groups.
MOST_SENT_GROUPS = 100_000


def per_group(facts: DataFrame) -> DataFrame:
    """``facts``, one row per group, computed once and ready to be joined to the rows of the groups.

    Few groups are broadcast, so a group holding a third of all rows stays spread over its tasks; for many groups the
    planner chooses.
    """
    checkpoint_root(facts.sparkSession)
    held = facts.checkpoint()
    return F.broadcast(held) if held.limit(MOST_SENT_GROUPS + 1).count() <= MOST_SENT_GROUPS else held


def _cols(cols) -> list[Column]:
    return [c if isinstance(c, Column) else F.col(c) for c in cols]


def row_index(df: DataFrame, order, start: int = 1, name: str = "idx", partitions: int | None = None,
              with_total: bool = False):
    """Add ``name`` = start, start + 1, ... consecutively over the total order ``order``.

    ``order`` should be a total order (add tie-breakers); rows equal in every order key
    are numbered in an unspecified but consistent order. Returns the DataFrame, or
    ``(DataFrame, total_rows)`` when ``with_total`` is set.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = _cols(order)
    ranged = (df.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys)
              .withColumn("_rid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    pid = F.shiftright(F.col("_rid"), _POSITION_BITS)
    counts = ranged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r["_pid"]):
        offsets.append((row["_pid"], running))
        running += row["_n"]
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_pid long, _off long")
    out = (ranged.join(F.broadcast(offset_df), pid == offset_df["_pid"])
           .select(*[F.col(c) for c in df.columns],
                   (F.col("_off") + F.col("_rid").bitwiseAND(F.lit(_POSITION_MASK)) + F.lit(start))
                   .cast("bigint").alias(name)))
    return (out, running) if with_total else out


def first_n_per_group(df: DataFrame, group, order, n: int, name: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group by ``order`` (a total order), other rows dropped.

    The filter on ``row_number() <= n`` lets Spark apply a per-partition group limit
    before the shuffle, so a group holding a third of all rows still sends at most n rows
    per input partition.
    """
    w = Window.partitionBy(*_cols(group)).orderBy(*_cols(order))
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n) \
        .withColumn(name, F.col(name).cast("int"))


def group_positions(df: DataFrame, group, order, name: str = "pos", start: int = 1) -> DataFrame:
    """Add ``name`` = start, start + 1, ... within each group in ``order`` (a total order).

    One global numbering over (group, order) spread over range partitions, made relative
    to each group's first number; a group holding a third of all rows is never sorted in
    one task.
    """
    group_cols = [g if isinstance(g, str) else g for g in group]
    indexed = row_index(df, [*group_cols, *order], start=0, name="_g")
    first = per_group(indexed.groupBy(*group_cols).agg(F.min("_g").alias("_first")))
    return indexed.join(first, group_cols).select(
        *df.columns, (F.col("_g") - F.col("_first") + F.lit(start)).alias(name))


def running_sums(df: DataFrame, group: list[str], order, values: list[str], suffix: str = "_cum",
                 partitions: int | None = None) -> DataFrame:
    """Add ``<value><suffix>`` = sum of ``value`` over rows of the same group up to and including this one.

    Rows are range-partitioned on (group, order) and checkpointed; each partition sums its
    rows locally in one sorted pass, the per-partition totals (one row per partition) give
    global offsets, and each group's running sum is the global one minus the total before
    the group's first row. No group is ever gathered into a single task.
    """
    import pandas as pd

    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*[F.col(g) for g in group], *_cols(order)]
    ranged = df.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys)
    out_schema = T.StructType(list(ranged.schema.fields))
    for v in values:
        out_schema = out_schema.add(f"_loc_{v}", "double")
    out_schema = out_schema.add("_pid", "long").add("_seqno", "long")

    def local_sums(batches):
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        offset = {v: 0.0 for v in values}
        seqno = 0
        for pdf in batches:
            for v in values:
                col = pdf[v].astype("float64").fillna(0.0)
                pdf[f"_loc_{v}"] = col.cumsum() + offset[v]
                if len(pdf):
                    offset[v] = float(pdf[f"_loc_{v}"].iloc[-1])
            pdf["_pid"] = pid
            pdf["_seqno"] = pd.RangeIndex(seqno, seqno + len(pdf))
            seqno += len(pdf)
            yield pdf

    local = ranged.mapInPandas(local_sums, out_schema).checkpoint(eager=True)
    totals = local.groupBy("_pid").agg(*[F.sum(v).alias(v) for v in values]).collect()
    rows, acc = [], {v: 0.0 for v in values}
    for r in sorted(totals, key=lambda r: r["_pid"]):
        rows.append((r["_pid"], *[acc[v] for v in values]))
        for v in values:
            acc[v] += float(r[v] or 0.0)
    off_schema = "_pid long, " + ", ".join(f"_off_{v} double" for v in values)
    offsets = spark.createDataFrame(rows or [(0, *[0.0] * len(values))], off_schema)
    glob = local.join(F.broadcast(offsets), "_pid").select(
        *df.columns, "_pid", "_seqno",
        *[(F.col(f"_loc_{v}") + F.col(f"_off_{v}")).alias(f"_glob_{v}") for v in values])
    if not group:
        return glob.select(*df.columns, *[F.col(f"_glob_{v}").alias(f"{v}{suffix}") for v in values])
    first_key = F.struct("_pid", "_seqno")
    base = per_group(glob.groupBy(*group).agg(*[
        F.min_by(F.col(f"_glob_{v}") - F.coalesce(F.col(v).cast("double"), F.lit(0.0)), first_key).alias(f"_base_{v}")
        for v in values]))
    return glob.join(base, group).select(
        *df.columns, *[(F.col(f"_glob_{v}") - F.col(f"_base_{v}")).alias(f"{v}{suffix}") for v in values])

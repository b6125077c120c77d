"""Near-duplicate embeddings: spherical k-means cells, blocked cosine products, one vector kept per group.

Every vector belongs to the cell of its most similar centre. A similar vector in another cell
can only lie close to the border between both cells, so vectors near a border also visit the
neighbour. No pair above the threshold is missed, and tight clusters need few visits.

Cells are cut into blocks; one task compares two blocks and returns only link counts and the
smallest member of each group it sees. Equal vectors are compared once, whatever their number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.tables import read_table, saved

#: The centres are fitted on at most this many vectors, those with the smallest id hashes.
MAX_FIT_ROWS = 20_000
VECTORS_PER_CELL = 20_000
MAX_CELLS = 1024
BLOCK_ROWS = 2000


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 15) -> np.ndarray:
    """Unit centres of ``cells`` groups of unit ``vectors``; starts from evenly spaced rows."""
    centres = vectors[np.linspace(0, len(vectors) - 1, cells).astype(int)]
    for _ in range(rounds):
        own = (vectors @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, vectors)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return centres


def _unit(vectors: pa.Array) -> np.ndarray:
    table = np.asarray(vectors.flatten(), dtype=np.float64).reshape(len(vectors), -1)
    table = table / np.abs(table).max(axis=1, keepdims=True)
    return table / np.linalg.norm(table, axis=1, keepdims=True)


def _placed(vectors: DataFrame, centres: dict[int, np.ndarray], least: float) -> DataFrame:
    """``vectors`` once for their own cell and once per higher-numbered cell that may hold similar ones."""
    shared = vectors.sparkSession.sparkContext.broadcast(centres)
    reach = float(np.sqrt(1 - least ** 2)) + 1e-9 if least > 0 else 2.0

    def run(batches):
        for batch in batches:
            sizes = batch.column("dim").to_numpy()
            for dim in np.unique(sizes):
                part = batch.filter(pa.array(sizes == dim))
                middle = shared.value[int(dim)]
                near = _unit(part.column("vector")) @ middle.T
                own = near.argmax(1)
                apart = np.linalg.norm(middle[own][:, None] - middle[None], axis=2)
                visits = near[np.arange(len(own)), own][:, None] - near <= reach * apart
                visits &= np.arange(len(middle)) >= own[:, None]
                row, cell = np.nonzero(visits)
                out = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*out.columns, pa.array(cell.astype(np.int32)), pa.array(own[row] == cell)],
                                                 [*part.schema.names, "cell", "home"])

    return vectors.mapInArrow(run, "label long, dim int, vector array<double>, id long, size long, cell int, home boolean")


def _compare(least: float):
    """Link counts and block-wise groups between the members of one pair of blocks."""
    def run(table: pa.Table) -> pa.Table:
        ids, sizes = table.column("id").to_numpy(), table.column("size").to_numpy()
        block, home = table.column("block").to_numpy(), table.column("home").to_numpy(zero_copy_only=False)
        vectors = _unit(table.column("vector").combine_chunks())
        links = vectors @ vectors.T >= least
        links &= home[:, None] | home
        if table.column("low")[0].as_py() != table.column("high")[0].as_py():
            links &= block[:, None] != block
        np.fill_diagonal(links, False)
        linked = np.flatnonzero(links.any(1))
        links, ids, sizes = links[np.ix_(linked, linked)], ids[linked], sizes[linked]
        root, before = ids.copy(), None
        while len(ids) and (before is None or (root != before).any()):
            before = root
            root = np.minimum(root, np.where(links, root, np.iinfo(np.int64).max).min(1))
        return pa.table({"id": ids, "root": root, "links": links @ sizes}, pa.schema([("id", pa.int64()), ("root", pa.int64()), ("links", pa.int64())]))

    return run


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                    least: float = 0.93) -> DataFrame:
    """(id, n_links, component_id, kept), one row per vector.

    Vectors of equal, non-null label and dimension are linked when their cosine is ``least`` or
    more. Vectors that are null, empty or zero, or hold null or non-finite components, link with
    nothing. Rows with a null id are left out; ids are expected to be unique.
    """
    rows = vectors.select(vectors[id_col].cast("long").alias("id"), vectors[label_col].cast("long").alias("label"),
                          vectors[vector_col].cast("array<double>").alias("vector")).where("id is not null")
    sound = ("label is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
             " and exists(vector, x -> x <> 0)")
    key = ["label", "dim", "vector"]
    valid = rows.where(sound).withColumn("dim", F.size("vector"))
    classes = saved(valid.groupBy(*key).agg(F.min("id").alias("id"), F.count("*").alias("size")), "vectors")
    centres = {}
    for dim, n in [(r["dim"], r["count"]) for r in classes.groupBy("dim").count().collect()]:
        sample = classes.where(F.col("dim") == dim).orderBy(F.xxhash64("id")).limit(MAX_FIT_ROWS).select("vector").toArrow()
        sample = _unit(sample.column("vector").combine_chunks())
        centres[dim] = spherical_kmeans(sample, min(-(-n // VECTORS_PER_CELL), MAX_CELLS, len(sample)))

    placed = saved(_placed(classes.select(*key, "id", "size"), centres, least), "placed")
    place = ["label", "dim", "cell"]
    blocks = placed.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    dealt = (placed.join(blocks, place).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    found = saved(dealt.groupBy(*place, "low", "high").applyInArrow(_compare(least), "id long, root long, links long"), "near")
    groups = connected_components(found.select("id", "root"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    facts = (classes.join(links, "id", "left").join(groups, classes["id"] == groups["node"], "left")
             .select(*key, (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    result = valid.join(facts, key).select("id", "n_links", "component_id")
    alone = rows.where(f"not coalesce({sound}, false)").select("id", F.lit(0).cast("long"), "id")
    return result.union(alone).withColumn("kept", F.col("id") == F.col("component_id")).withColumnRenamed("id", id_col)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings within each label, and the vector each group keeps."""
    return near_duplicates(read_table(spark, data_dir, "embeddings"))

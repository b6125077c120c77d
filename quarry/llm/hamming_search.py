"""Nearest neighbours by largest inner product: binary codes, multi-index hashing and a float rerank.

Vectors are lifted to one sphere, where the largest inner product is the smallest distance, and
turned into 256-bit codes by rotations learned from a sample. A code within Hamming distance r
of a query's agrees with it up to r / 32 bits in at least one of its 32 bytes (pigeonhole), so
an index of every byte finds all codes within r. Their vectors are then compared exactly.

The radius is measured, not guessed: a few queries are compared with every vector, and r is the
distance within which the codes of nearly all their true neighbours lie. Queries that find too
few neighbours within it search again without a limit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.blocks import first_rows, matrix, meet, sound_vectors, top
from quarry.llm.tables import read_table, saved

CODE_BYTES = 32
#: Rotations are learned from at most this many vectors, those with the smallest id hashes.
MAX_FIT_ROWS = 10_000
FIT_ROUNDS = 15
#: The radius is measured with this many queries and holds this share of their true neighbours.
MEASURED_QUERIES = 256
NEIGHBOURS_WITHIN = 0.98

POPCOUNT = np.bitwise_count(np.arange(256, dtype=np.uint8)).astype(np.int64)
FOUND = "query_id long, vec_id long, score double, apart int"


class Coder:
    """Lifts vectors to a sphere and gives their binary codes."""

    def __init__(self, sample: np.ndarray, longest: float, seed: int = 7):
        self.longest = longest
        lifted = self._lift(sample, rows=True)
        self.middle = lifted.mean(0)
        lifted = lifted - self.middle
        rng, dim = np.random.default_rng(seed), lifted.shape[1]
        parts = []
        while sum(p.shape[1] for p in parts) < 8 * CODE_BYTES:
            rotation = np.linalg.qr(rng.normal(size=(dim, dim)))[0]
            for _ in range(FIT_ROUNDS):
                left, _, right = np.linalg.svd(lifted.T @ np.where(lifted @ rotation > 0, 1.0, -1.0))
                rotation = left @ right
            parts.append(rotation)
        self.rotations = np.hstack(parts)[:, :8 * CODE_BYTES]

    def _lift(self, vectors: np.ndarray, rows: bool) -> np.ndarray:
        """Rows get the component that brings them to the longest vector's length; queries are scaled to it."""
        size = np.linalg.norm(vectors, axis=1)
        if rows:
            return np.column_stack([vectors, np.sqrt(np.maximum(self.longest ** 2 - size ** 2, 0))])
        return np.column_stack([vectors * (self.longest / size)[:, None], np.zeros(len(vectors))])

    def codes(self, vectors: np.ndarray, rows: bool) -> np.ndarray:
        return np.packbits((self._lift(vectors, rows) - self.middle) @ self.rotations > 0, axis=1)


def _words(codes: np.ndarray) -> np.ndarray:
    """Codes as columns of 64-bit words."""
    return np.ascontiguousarray(codes.reshape(-1, CODE_BYTES).view(np.uint64).T)


def _apart(words: np.ndarray, code: np.ndarray) -> np.ndarray:
    """How many bits each column of ``words`` differs from ``code``."""
    return np.bitwise_count(words ^ _words(code)).sum(0, dtype=np.int16)


class ByteIndex:
    """For every byte of the code and every value it may have in a query: the rows that differ in few enough bits."""

    def __init__(self, codes: np.ndarray, radius: int):
        self.bytes, self.words, self.radius = np.ascontiguousarray(codes.T), _words(codes), radius
        share, extra = divmod(radius, CODE_BYTES)
        #: Were all bytes further apart than this, their differences would add up to more than the radius.
        self.limits = [share - (n > extra) for n in range(CODE_BYTES)]
        self.lists: dict[tuple[int, int], np.ndarray] = {}

    def _near(self, place: int, value: int) -> np.ndarray:
        found = self.lists.get((place, value))
        if found is None:
            probed = POPCOUNT[np.arange(256) ^ value] <= self.limits[place]
            found = self.lists[place, value] = np.packbits(probed[self.bytes[place]])
        return found

    def within(self, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows within the radius of ``code``, and their distances."""
        met = np.bitwise_or.reduce([self._near(n, v) for n, v in enumerate(code.tolist()) if self.limits[n] >= 0])
        rows = np.flatnonzero(np.unpackbits(met, count=self.words.shape[1]))
        apart = _apart(self.words[:, rows], code)
        close = apart <= self.radius
        return rows[close], apart[close]


def _nearest(query: int, vector: np.ndarray, rows: np.ndarray, apart: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pa.RecordBatch:
    """The ``k`` best of ``rows`` for one query, which is none of them itself."""
    other = ids[rows] != query
    rows, apart = rows[other], apart[other]
    scores = (vectors[rows] * vector).sum(1)
    best = top(scores, ids[rows], k)
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(best), query)), pa.array(ids[rows[best]]), pa.array(scores[best]),
                                       pa.array(apart[best].astype(np.int32))], ["query_id", "vec_id", "score", "apart"])


EMPTY = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64()), "apart": pa.array([], pa.int32())})


def _code_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(-1, CODE_BYTES)


def _search(radii: dict[int, int], k: int):
    """The ``k`` nearest vectors of one block for every query of another, among those within the radius."""
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not queries.num_rows or not rows.num_rows:
            return EMPTY
        ids, vectors = rows.column("id").to_numpy(), matrix(rows.column("vector"))
        index = ByteIndex(_code_matrix(rows.column("code")), radii[rows.column("dim")[0].as_py()])
        asked = zip(queries.column("id").to_pylist(), matrix(queries.column("vector")), _code_matrix(queries.column("query_code")))
        return pa.Table.from_batches([_nearest(query, vector, *index.within(code), ids, vectors, k) for query, vector, code in asked]).combine_chunks()

    return run


def _coded(vectors: DataFrame, coders: dict[int, Coder]) -> DataFrame:
    shared = vectors.sparkSession.sparkContext.broadcast(coders)

    def run(batches):
        for batch in batches:
            sizes = batch.column("dim").to_numpy()
            for dim in np.unique(sizes):
                part = batch.filter(pa.array(sizes == dim))
                table, coder = matrix(part.column("vector")), shared.value[int(dim)]
                codes = [pa.array([c.tobytes() for c in coder.codes(table, rows)], pa.binary()) for rows in (True, False)]
                yield pa.RecordBatch.from_arrays([*part.columns, *codes], [*part.schema.names, "code", "query_code"])

    return vectors.mapInArrow(run, "id long, dim int, vector array<double>, asked boolean, code binary, query_code binary")


def _measured_radius(coded: DataFrame, dim: int, k: int) -> int:
    """The code distance within which nearly all true neighbours of a few queries lie; compares those with every vector."""
    rows = coded.where(F.col("dim") == dim)
    asked = rows.where("asked").orderBy(F.xxhash64("id")).limit(MEASURED_QUERIES).select("id", "vector", "query_code").toArrow()
    if not asked.num_rows:
        return 0
    shared = coded.sparkSession.sparkContext.broadcast((asked.column("id").to_pylist(), matrix(asked.column("vector")), _code_matrix(asked.column("query_code"))))

    def run(batches):
        for batch in batches:
            ids, vectors, words = batch.column("id").to_numpy(), matrix(batch.column("vector")), _words(_code_matrix(batch.column("code")))
            for query, vector, code in zip(*shared.value):
                yield _nearest(query, vector, np.arange(len(ids)), _apart(words, code), ids, vectors, k)

    near = first_rows(rows.select("id", "vector", "code").mapInArrow(run, FOUND), ["query_id"], "score", "vec_id", k)
    return int(near.agg(F.percentile("apart", NEIGHBOURS_WITHIN)).first()[0] or 0)


def nearest_neighbours(vectors: DataFrame, asked, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest vectors found for every row that the condition ``asked`` selects.

    Nearest means the largest inner product, ties by the smaller id; a query is no neighbour of its own. Every query gets
    ``k`` rows, or as many as there are other vectors of its dimension. Vectors that are null, empty or zero, or hold null
    or non-finite components, take no part. Of rows that share an id, one takes part. An empty table gives no rows.
    """
    rows = sound_vectors(vectors, id_col, vector_col, F.coalesce(asked, F.lit(False)).alias("asked")).where("exists(vector, x -> x <> 0)")
    rows = saved(rows.select("id", "dim", "vector", "asked"), "vectors")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    coders, others = {}, {}
    for dim, n, longest in rows.groupBy("dim").agg(F.count("*"), F.max(length)).collect():
        sample = rows.where(F.col("dim") == dim).orderBy(F.xxhash64("id")).limit(MAX_FIT_ROWS).select("vector").toArrow()
        coders[dim], others[dim] = Coder(matrix(sample.column("vector")), longest), min(k, n - 1)
    coded = saved(_coded(rows, coders), "codes")
    queries = coded.where("asked").select("id", "dim", "vector", "query_code")
    table = coded.select("id", "dim", "vector", "code")

    def search(queries: DataFrame, radii: dict[int, int]) -> DataFrame:
        return saved(first_rows(meet(queries, table, _search(radii, k), FOUND), ["query_id"], "score", "vec_id", k), "neighbours")

    near = search(queries, {dim: _measured_radius(coded, dim, k) for dim in coders})
    wanted = vectors.sparkSession.createDataFrame([*others.items()], "dim int, wanted int")
    counts = near.groupBy("query_id").count()
    few = (queries.join(F.broadcast(wanted), "dim").join(counts, queries["id"] == counts["query_id"], "left")
           .where("coalesce(count, 0) < wanted").select(*queries.columns))
    few = saved(few, "again")
    far = search(few, dict.fromkeys(coders, 8 * CODE_BYTES))
    full = near.join(few.select(F.col("id").alias("query_id")), "query_id", "left_anti")
    return full.unionByName(far).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every embedding whose id is divisible by 20."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)

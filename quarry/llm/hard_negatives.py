"""Hard negatives for contrastive training: rows of other labels that score nearly as high as a positive.

Scores are integer inner products, and the results are exact. Most rows are ruled out by one-bit
codes: a rotated vector is the sum of sign vectors, each scaled by its stored alignment with what
the codes before it left over, and of a remainder. Bit counts of a query's planes give its product
with every sign vector. By Cauchy-Schwarz the remainder adds no more than the product of two
stored lengths, so each score has certain bounds, and only rows whose bounds allow a place in the
result are scored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.blocks import first_rows, matrix, meet, sound_vectors, top
from quarry.llm.tables import saved

#: One-bit codes per vector, each for what the ones before it left over, and bit planes of a query.
CODES = 6
PLANES = 7
#: Scaled components beyond this are taken as this, so that sums stay within 64 bits.
LARGEST = 2 ** 24
ROTATION_SEED = 11

POSITIVE = "anchor_id long, positive_id long, positive_score long"
NEGATIVE = POSITIVE + ", negative_id long, negative_score long"


def rotation(dim: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(ROTATION_SEED).normal(size=(dim, dim)))[0]


def sign_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(codes, alignments, rest): packed signs and alignment per vector and code, and the length of the remainder."""
    left = vectors @ rotation(vectors.shape[1])
    codes, alignments = [], []
    for _ in range(CODES):
        signs = left > 0
        unit = np.where(signs, 1.0, -1.0) / np.sqrt(left.shape[1])
        alignments.append((left * unit).sum(1))
        left = left - alignments[-1][:, None] * unit
        codes.append(_words(signs))
    return np.stack(codes, axis=1), np.stack(alignments, axis=1), np.linalg.norm(left, axis=1)


def _words(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words, filled up with zeros."""
    packed = np.packbits(bits, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


class Bounds:
    """Certain lower and upper bounds of the scores between a query and the vectors of one block."""

    def __init__(self, rows: pa.Table):
        self.dim = rows.column("dim")[0].as_py()
        self.codes = np.frombuffer(b"".join(rows.column("codes").to_pylist()), dtype=np.uint64).reshape(rows.num_rows, CODES, -1)
        self.ones = np.bitwise_count(self.codes).sum(2, dtype=np.int64)
        self.alignments, self.rest = matrix(rows.column("alignments")), rows.column("rest").to_numpy()
        self.size = np.linalg.norm(self.alignments, axis=1) * np.sqrt(CODES) + self.rest
        self.rotation = rotation(self.dim)

    def of(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        turned = query @ self.rotation
        low = turned.min()
        step = max((turned.max() - low) / (2 ** PLANES - 1), 1e-12)
        levels = np.rint((turned - low) / step).astype(np.int64)
        planes = _words((levels >> np.arange(PLANES)[:, None] & 1).astype(bool))
        # The product of signs and levels: what stands at ones counts for it, the rest against it.
        counted = sum(np.bitwise_count(self.codes & plane).sum(2, dtype=np.int64) << n for n, plane in enumerate(planes))
        products = (step * (2 * counted - levels.sum()) + low * (2 * self.ones - self.dim)) / np.sqrt(self.dim)
        estimate = (products * self.alignments).sum(1)
        rounding = np.linalg.norm(turned - (low + step * levels))
        reach = np.linalg.norm(query) * self.rest + rounding * self.size
        reach += 1e-6 * (1 + np.linalg.norm(query) * self.size)
        return estimate - reach, estimate + reach


def _indexed(vectors: DataFrame) -> DataFrame:
    """``vectors`` with their codes, alignments and the length of the remainder."""
    def run(batches):
        for batch in batches:
            sizes = batch.column("dim").to_numpy()
            for dim in np.unique(sizes):
                part = batch.filter(pa.array(sizes == dim))
                codes, alignments, rest = sign_codes(matrix(part.column("vector")))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(list(alignments), pa.list_(pa.float64())), pa.array(rest)],
                    [*part.schema.names, "codes", "alignments", "rest"])

    return vectors.mapInArrow(run, "id long, dim int, label long, anchor boolean, vector array<long>, codes binary, alignments array<double>, rest double")


def _table(found: list[tuple], schema: str) -> pa.Table:
    names = [column.split()[0] for column in schema.split(", ")]
    columns = zip(*found) if found else [[np.zeros(0, np.int64)]] * len(names)
    return pa.table({name: np.concatenate(parts).astype(np.int64) for name, parts in zip(names, columns)})


def _positives(n: int):
    """For each anchor the ``n`` highest scores among the block's other rows of its label."""
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and rows.num_rows:
            ids, labels, vectors, bounds = rows.column("id").to_numpy(), rows.column("label").to_numpy(), matrix(rows.column("vector"), np.int64), Bounds(rows)
            for anchor, label, query in zip(anchors.column("id").to_pylist(), anchors.column("label").to_pylist(), matrix(anchors.column("vector"), np.int64)):
                same = np.flatnonzero((labels == label) & (ids != anchor))
                low, high = (b[same] for b in bounds.of(query))
                if len(same) > n:
                    same = same[high >= np.partition(low, -n)[-n]]
                scores = vectors[same] @ query
                best = top(scores, ids[same], n)
                found.append((np.full(len(best), anchor), ids[same[best]], scores[best]))
        return _table(found, POSITIVE)

    return run


def _negatives(n: int, least: int):
    """For each anchor and positive the ``n`` highest scores of other labels from ``least`` percent of the positive's up to its own."""
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and rows.num_rows:
            ids, labels, vectors, bounds = rows.column("id").to_numpy(), rows.column("label").to_numpy(), matrix(rows.column("vector"), np.int64), Bounds(rows)
            asked = zip(*(anchors.column(c).to_pylist() for c in ("id", "label", "positives")), matrix(anchors.column("vector"), np.int64))
            for anchor, label, positives, query in asked:
                low, high = bounds.of(query)
                for positive in positives:
                    score = positive["positive_score"]
                    fitting = (labels != label) & (100 * high >= least * score) & (low <= score)
                    certain = low[fitting & (100 * low >= least * score) & (high <= score)]
                    if len(certain) > n:
                        fitting &= high >= np.partition(certain, -n)[-n]
                    other = np.flatnonzero(fitting)
                    scores = vectors[other] @ query
                    inside = (100 * scores >= least * score) & (scores <= score)
                    other, scores = other[inside], scores[inside]
                    best = top(scores, ids[other], n)
                    same = np.ones(len(best), np.int64)
                    found.append((anchor * same, positive["positive_id"] * same, score * same, ids[other[best]], scores[best]))
        return _table(found, NEGATIVE)

    return run


def hard_negatives(vectors: DataFrame, anchors, positives: int = 5, negatives: int = 5, least: int = 80, scale: int = 256,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that the condition ``anchors`` selects.

    A score is the inner product of vectors whose components are ``floor(scale * x)``. An anchor's positives are the first
    other rows of its label by score, ties by the smaller id. Each is returned with the first rows of other labels whose
    score is at most its own and at least ``least`` percent of it. Anchors or positives without such rows give none.

    Rows with a null label or id, or a null or empty vector, or null or non-finite components take no part. Of rows that
    share an id, one takes part. Vectors of different dimension are never compared. An empty table gives no rows.
    """
    whole = f"transform(vector, x -> cast(greatest(least(floor({scale} * x), {LARGEST}), -{LARGEST}) as bigint))"
    rows = sound_vectors(vectors.where(vectors[label_col].isNotNull()), id_col, vector_col,
                         vectors[label_col].cast("long").alias("label"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    index = saved(_indexed(rows.select("id", "dim", "label", "anchor", F.expr(whole).alias("vector"))), "index")
    asked = index.where("anchor").select("id", "dim", "label", "vector")
    table = index.select("id", "dim", "label", "vector", "codes", "alignments", "rest")
    near = first_rows(meet(asked, table, _positives(positives), POSITIVE), ["anchor_id"], "positive_score", "positive_id", positives)
    near = saved(near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "positives")
    asked = asked.join(near, asked["id"] == near["anchor_id"]).select("id", "dim", "label", "vector", "positives")
    found = first_rows(meet(asked, table, _negatives(negatives, least), NEGATIVE), ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return found.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")

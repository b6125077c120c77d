"""Nearest neighbours and hard negatives against brute force, on small vectors made up for the tests."""
import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import blocks, hamming_search
from quarry.llm.hamming_search import ByteIndex, nearest_neighbours
from quarry.llm.hard_negatives import Bounds, hard_negatives, sign_codes

SCHEMA = "vec_id long, embedding array<double>, label int, score string, dim string"


def ranked(scores, ids):
    return np.lexsort((ids, -scores))


@pytest.fixture
def vectors():
    """Clusters, equal vectors, different lengths, one other dimension, and rows that take no part."""
    rng = np.random.default_rng(5)
    base = rng.normal(size=(12, 16))
    rows = [base[i % 12] * (1 + i % 3) + rng.normal(scale=0.6, size=16) for i in range(400)] + [base[0]] * 40
    table = [(i, v.tolist(), i // 12 % 4, "x", "x") for i, v in enumerate(rows)]
    odd = [(900, None, 1), (910, [0.0] * 16, 1), (920, [float("nan")] * 16, 1), (930, [None, 1.0], 1), (940, [], 0), (None, [1.0] * 16, 1),
           (1000, [1.0, 2.0], 1), (1001, [2.0, 2.0], 1), (1002, [2.0, 2.5], 2)]
    return np.array(rows), table + [(*r, "x", "x") for r in odd] + table[:3]


@pytest.mark.parametrize("rows,queries", [(32_768, 8192), (30, 7)])
def test_neighbours_close_to_brute_force(spark, monkeypatch, vectors, rows, queries):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", rows)
    monkeypatch.setattr(blocks, "BLOCK_QUERIES", queries)
    table, listed = vectors
    found = {}
    for q, rank, v, score in nearest_neighbours(spark.createDataFrame(listed, SCHEMA), F.col("vec_id") % 10 == 0, k=8).collect():
        found.setdefault(q, {})[rank] = (v, score)
    ids, hits = np.arange(len(table)), 0
    assert set(found) == {*range(0, 440, 10), 1000}
    for q in range(0, 440, 10):
        scores = (table * table[q]).sum(1)
        near = [found[q][r] for r in range(1, 9)]
        assert len(found[q]) == 8 and near == sorted(near, key=lambda n: (-n[1], n[0]))
        assert all(n != q and s == pytest.approx(scores[n], rel=1e-12) for n, s in near)
        scores[q] = -np.inf
        hits += len({n for n, _ in near} & set(ranked(scores, ids)[:8].tolist()))
    assert hits >= 0.9 * 44 * 8
    assert found[1000] == {1: (1002, 7.0), 2: (1001, 6.0)}


def test_byte_index_finds_every_code_within_the_radius():
    codes = np.random.default_rng(3).integers(0, 4, (500, hamming_search.CODE_BYTES), dtype=np.uint8)
    for radius in (0, 5, 20, 31, 40, 64, 256):
        index = ByteIndex(codes, radius)
        for code in codes[:20]:
            apart = np.bitwise_count(codes ^ code).sum(1)
            rows, measured = index.within(code)
            assert rows.tolist() == np.flatnonzero(apart <= radius).tolist() and measured.tolist() == apart[rows].tolist()


def test_neighbours_of_few_or_no_vectors(spark):
    table = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert nearest_neighbours(table([]), F.lit(True)).count() == 0
    assert nearest_neighbours(table([(1, [1.0, 0.0])]), F.lit(True)).count() == 0
    assert nearest_neighbours(table([(1, [1.0, 0.0]), (2, [0.5, 0.0])]), F.col("vec_id") == 7).count() == 0


def test_score_bounds_hold():
    import pyarrow as pa

    rng = np.random.default_rng(8)
    for dim in (1, 7, 64, 70):
        table = np.vstack([rng.integers(-300, 300, (200, dim)), np.zeros((1, dim), int)])
        codes, alignments, rest = sign_codes(table)
        block = pa.table({"dim": [dim] * 201, "codes": [c.tobytes() for c in codes], "alignments": alignments.tolist(), "rest": rest})
        for query in table[::20]:
            low, high = Bounds(block).of(query)
            assert (low <= table @ query).all() and (table @ query <= high).all()
            assert dim < 64 or (high - low).mean() < 0.01 + 0.5 * np.linalg.norm(query) * np.linalg.norm(table, axis=1).mean()


@pytest.mark.parametrize("rows,queries", [(32_768, 8192), (30, 7)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, vectors, rows, queries):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", rows)
    monkeypatch.setattr(blocks, "BLOCK_QUERIES", queries)
    table, listed = vectors
    listed = [*listed, (2000, table[0].tolist(), None, "x", "x")]
    found = hard_negatives(spark.createDataFrame(listed, SCHEMA), F.col("vec_id") % 10 == 0, positives=3, negatives=4, scale=16)
    whole, ids, label = np.floor(16 * table).astype(int), np.arange(len(table)), np.arange(len(table)) // 12 % 4
    ids, label, whole = np.append(ids, 910), np.append(label, 1), np.vstack([whole, np.zeros(16, int)])
    expected = []
    for a in np.flatnonzero(ids % 10 == 0):
        scores = whole @ whole[a]
        order = ranked(scores, ids)
        for p in [n for n in order if label[n] == label[a] and n != a][:3]:
            fit = [n for n in order if label[n] != label[a] and 80 * scores[p] <= 100 * scores[n] <= 100 * scores[p]]
            expected += [(ids[a], ids[p], r + 1, ids[n], scores[p], scores[n]) for r, n in enumerate(fit[:4])]
    got = sorted(tuple(r) for r in found.collect() if r.anchor_id != 1000)
    assert len(expected) > 200 and got == sorted(expected)


def test_no_hard_negatives(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives(table, F.lit(True)).count() == 0

"""Learned models: invariants on small tables (held-out quality, ranges, saved models)."""
import tempfile

import numpy as np
from pyspark.sql import functions as F

from quarry.models.boosting import BinnedRows, StumpBoost
from quarry.plans import access_models
from quarry.sources.tables import read_table
from tests.conftest import sf_dir


def _pending(spark, d):
    return read_table(spark, d, "access_log").where(F.col("action").isNull()).select("request_id")


def test_ensemble_scores_are_scaled_ranks(spark):
    d = sf_dir("sf0.001")
    rows = access_models.ensemble(spark, d).collect()
    n = len(rows)
    assert n == _pending(spark, d).count()
    assert sorted(r.score for r in rows) == [i / (n - 1) for i in range(n)]


def test_boosted_stumps_match_numpy(spark):
    # Made-up rows for the test; a brute-force stump search in NumPy must choose the same splits.
    rng = np.random.default_rng(1)
    x = rng.integers(0, 6, size=(300, 3)).astype(float)
    y = ((x[:, 0] + rng.normal(0, 1, 300)) > 2.5).astype(int)
    df = spark.createDataFrame([(float(a), float(b), float(c), int(l)) for (a, b, c), l in zip(x, y)],
                               "a double, b double, c double, label int")
    edges = {f: [0.5, 1.5, 2.5, 3.5, 4.5] for f in "abc"}
    model = StumpBoost(list("abc"), rounds=5, rate=0.7).fit(df, edges=edges)
    ys = 2 * y - 1
    score = np.zeros(300)
    eps = np.finfo(float).eps
    for _ in range(5):
        w = np.exp(-0.7 * ys * score)
        best = None
        for f in range(3):
            for cut in [0.5, 1.5, 2.5, 3.5, 4.5]:
                left = x[:, f] < cut
                g = 0.0
                for side in (left, ~left):
                    tot = w[side].sum()
                    if tot == 0:
                        g = np.inf
                        break
                    p = w[side & (y == 1)].sum() / tot
                    g += tot * (1 - p ** 2 - (1 - p) ** 2)
                if best is None or g < best[0] - 1e-12:
                    best = (g, f, cut)
        _, f, cut = best
        left = x[:, f] < cut
        for side in (left, ~left):
            p = np.clip(w[side & (y == 1)].sum() / w[side].sum(), eps, 1 - eps)
            score[side] += 0.5 * np.log(p / (1 - p))
    got = model.transform(df).select("margin").toPandas().margin.to_numpy()
    assert np.allclose(got, score, atol=1e-9)


def test_boosting_keeps_one_small_number_per_cell(spark):
    rows = spark.range(5000).select((F.col("id") % 7).cast("double").alias("a"), (F.col("id") % 3).cast("double").alias("b"), (F.col("id") % 2).alias("label"))
    packed = BinnedRows(rows, ["a", "b"], {"a": [2.5, 4.5], "b": [0.5]}).df
    assert packed.agg(F.sum(F.length("cells"))).first()[0] == 5000 * 3
    assert packed.count() < 50

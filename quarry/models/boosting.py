"""Adaptive boosting of decision stumps (real-valued AdaBoost, two classes).

Each round fits a depth-1 tree on weighted rows, scores its two leaves with
h = 0.5 * ln(p1 / p0) from the weighted class shares (clipped away from 0 and 1), and
reweights rows by w <- w * exp(-rate * y * h(x)), y = +1 / -1 (Friedman, Hastie and
Tibshirani, 2000). The model predicts class 1 when the summed h is >= 0.

Because every stump reads a single feature, the summed model is additive per feature:
F(x) = sum_f T_f[bin_f(x)], one small lookup table per feature. Row weights are
therefore recomputed as exp(-rate * y * F(x)) from those tables in every round; no
per-row weight is stored, lineage never grows, and a round is one pass over the cached
binned rows: each task histograms its rows into (feature, bin) weight sums with NumPy
and a grouped sum merges the tasks' cells. Only the features x bins sums (a fixed-size
result) reach the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EPS = float(np.finfo(float).eps)


def bin_edges(train: DataFrame, features: list[str], max_bins: int = 64, rel_error: float = 1e-3) -> dict[str, list[float]]:
    """Candidate split points per feature from approximate quantiles of the training rows."""
    probs = [i / max_bins for i in range(1, max_bins)]
    qs = train.approxQuantile(features, probs, rel_error)
    return {f: sorted(set(q)) for f, q in zip(features, qs)}


class BinnedRows:
    """Training rows reduced to a label and one bin number per feature, packed and persisted once.

    A persisted row holds a batch of training rows: one small number each for the label (0 or 1) and for every bin.
    """

    def __init__(self, df: DataFrame, features: list[str], edges: dict[str, list[float]], label: str = "label"):
        self.features, self.edges = features, edges
        self.kind = kind = np.min_scalar_type(max(self.n_bins(f) for f in features)).str
        splits = [[-float("inf"), *edges[f], float("inf")] for f in features]
        bucket = Bucketizer(splitsArray=splits, inputCols=features, outputCols=[f"_b_{f}" for f in features],
                            handleInvalid="keep")
        binned = bucket.transform(df).select(F.col(label).cast("int").alias("_y"), *[F.col(f"_b_{f}").cast("int") for f in features])

        def pack(batches):
            for batch in batches:
                table = np.array([column.to_numpy(zero_copy_only=False) for column in batch.columns]).astype(kind)
                yield pa.RecordBatch.from_arrays([pa.array([table.tobytes()])], ["cells"])

        self.df = binned.mapInArrow(pack, "cells binary").persist()

    def n_bins(self, f: str) -> int:
        return len(self.edges[f]) + 2


class StumpBoost:
    def __init__(self, features: list[str], rounds: int = 50, rate: float = 1.0, max_bins: int = 64,
                 label: str = "label"):
        self.features, self.rounds, self.rate, self.max_bins, self.label = features, rounds, rate, max_bins, label

    def fit(self, train: DataFrame, snapshots: list[int] | None = None, edges=None) -> "StumpBoostModel":
        """Fit ``rounds`` stumps; ``snapshots`` lists round counts whose models are also returned."""
        edges = edges or bin_edges(train, self.features, self.max_bins)
        rows = BinnedRows(train, self.features, edges, self.label)
        tables = {f: np.zeros(rows.n_bins(f)) for f in self.features}
        kept = {}
        for t in range(1, self.rounds + 1):
            sums = self._round_sums(rows, tables)
            best = self._best_stump(sums, rows)
            if best is None:
                break
            f, cut, h_left, h_right = best
            col = np.arange(rows.n_bins(f))
            tables[f] = tables[f] + np.where(col <= cut, h_left, h_right)
            if snapshots and t in snapshots:
                kept[t] = StumpBoostModel(self.features, edges, {k: v.copy() for k, v in tables.items()})
        rows.df.unpersist()
        model = StumpBoostModel(self.features, edges, tables)
        model.snapshots = kept
        return model

    def _round_sums(self, rows: BinnedRows, tables: dict[str, np.ndarray]) -> list:
        """(f, b, w1, w0) weighted class sums per feature and bin under the current model.

        Each task histograms its own rows with NumPy (weights recomputed from the
        lookup tables) and emits at most features x bins cells; a grouped sum merges them.
        """
        rate, kind, lookup = self.rate, rows.kind, [tables[f] for f in self.features]
        width = max(len(t) for t in lookup)

        def histogram(batches):
            # Negative rows have the first half of the cells of a feature, positive rows the second.
            sums = np.zeros((len(lookup), 2 * width))
            for batch in batches:
                for cells in batch.column(0):
                    label, *bins = np.frombuffer(cells.as_buffer(), kind).reshape(len(lookup) + 1, -1)
                    score = np.zeros(len(label))
                    for table, b in zip(lookup, bins):
                        if table.any():
                            score += table[b]
                    positive = label.astype(np.int64) * width
                    weight = np.exp(-rate * np.where(positive, 1.0, -1.0) * score)
                    for own, b in zip(sums, bins):
                        own += np.bincount(positive + b, weight, 2 * width)
            w0, w1 = sums[:, :width], sums[:, width:]
            f, b = np.nonzero((w1 > 0) | (w0 > 0))
            yield pa.RecordBatch.from_arrays([pa.array(f.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array(w1[f, b]), pa.array(w0[f, b])], ["f", "b", "w1", "w0"])

        cells = rows.df.mapInArrow(histogram, "f int, b int, w1 double, w0 double")
        return cells.groupBy("f", "b").agg(F.sum("w1").alias("w1"), F.sum("w0").alias("w0")).collect()

    def _best_stump(self, sums, rows: BinnedRows):
        best = None
        for i, f in enumerate(self.features):
            nb = rows.n_bins(f)
            w1, w0 = np.zeros(nb), np.zeros(nb)
            for r in sums:
                if r["f"] == i and r["b"] is not None:
                    w1[r["b"]] += r["w1"]
                    w0[r["b"]] += r["w0"]
            total1, total0 = w1.sum(), w0.sum()
            c1, c0 = np.cumsum(w1)[:-1], np.cumsum(w0)[:-1]
            r1, r0 = total1 - c1, total0 - c0
            left, right = c1 + c0, r1 + r0
            valid = (left > 0) & (right > 0)
            if not valid.any():
                continue
            with np.errstate(divide="ignore", invalid="ignore"):
                gini = left * (1 - (c1 / left) ** 2 - (c0 / left) ** 2) + right * (1 - (r1 / right) ** 2 - (r0 / right) ** 2)
            gini = np.where(valid, gini, np.inf)
            cut = int(np.argmin(gini))
            if best is None or gini[cut] < best[0]:
                p_left = np.clip(c1[cut] / left[cut], EPS, 1 - EPS)
                p_right = np.clip(r1[cut] / right[cut], EPS, 1 - EPS)
                h_left = 0.5 * np.log(p_left / (1 - p_left))
                h_right = 0.5 * np.log(p_right / (1 - p_right))
                best = (gini[cut], f, cut, h_left, h_right)
        return None if best is None else best[1:]


class StumpBoostModel:
    def __init__(self, features, edges, tables):
        self.features, self.edges, self.tables = features, edges, tables
        self.snapshots = {}

    def transform(self, df: DataFrame) -> DataFrame:
        splits = [[-float("inf"), *self.edges[f], float("inf")] for f in self.features]
        bucket = Bucketizer(splitsArray=splits, inputCols=self.features,
                            outputCols=[f"_b_{f}" for f in self.features], handleInvalid="keep")
        binned = bucket.transform(df)
        total = F.lit(0.0)
        for f in self.features:
            if np.any(self.tables[f]):
                total = total + F.element_at(F.array(*[F.lit(float(v)) for v in self.tables[f]]),
                                             F.col(f"_b_{f}").cast("int") + 1)
        return binned.withColumn("margin", total) \
            .withColumn("prediction", (F.col("margin") >= 0).cast("double")) \
            .drop(*[f"_b_{f}" for f in self.features])

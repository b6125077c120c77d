"""Expected toxicity of texts by ordinal regression on the words they contain.

A cumulative-link model: with thresholds t1 < t2 < ... and one weight per word shared by all of
them, the chance of a grade above k is ``sigmoid(score - t_k)``, where the score sums the weights
of a text's distinct words. Words are hashed to a fixed number of features, and an L1 penalty
leaves weights only on words that tell grades apart.

The model is fitted on a bounded sample of labelled texts and applied to every whole text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import map_texts, read_table, release_memory, rows_with_ids, saved, small_batches
from quarry.llm.wordhash import SIGNS, text_blocks, word_hashes

FEATURE_BITS = 20
#: Words of one stem share the hashes of their first bytes.
BEGINNINGS = (4, 5, 6, 7)
#: At most this many labelled texts are used to fit the model, those with the smallest id hashes.
MAX_FIT_ROWS = 12_000
#: Features in fewer labelled texts are not used.
LEAST_ROWS = 5
#: A word marks toxic texts if it is in this many labelled ones, and this share of those are toxic.
MARK_ROWS, MARK_SHARE = 8, 0.95


class OrdinalModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray


def _features(texts: pa.Array, chosen: np.ndarray | None = None):
    """Per text the sorted distinct features of its words and word beginnings, only those in the mask ``chosen`` if given."""
    for _, data, offsets in text_blocks(texts):
        hashes, rows = word_hashes(data, offsets, SIGNS, BEGINNINGS)
        found = (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64).T.ravel()
        rows = rows * (1 + len(BEGINNINGS))
        if chosen is not None:
            at = np.flatnonzero(chosen[found])
            rows, found = np.searchsorted(at, rows), found[at]
        yield from (np.unique(found[a:b]) if b > a else found[:0] for a, b in zip(rows[:-1], rows[1:]))


def severity_grades(toxic: np.ndarray, features: list[np.ndarray]) -> np.ndarray:
    """Grades 0 to 3 from yes-or-no labels: toxic texts count more the more marking words they hold.

    0: not toxic; 1: toxic with at most one marking word; 2: with two or three; 3: with more.
    """
    flat = np.concatenate([np.zeros(0, np.int64), *features])
    by = np.repeat(toxic, [len(f) for f in features])
    total = np.bincount(flat, minlength=1 << FEATURE_BITS)
    bad = np.bincount(flat, weights=by, minlength=1 << FEATURE_BITS)
    marks = (total >= MARK_ROWS) & (bad >= MARK_SHARE * total)
    held = np.array([marks[f].sum() for f in features], dtype=np.int64) / (1 + len(BEGINNINGS))
    return np.where(toxic > 0, 1 + (held > 1) + (held > 3), 0)


def fit_ordinal(grades: np.ndarray, features: list[np.ndarray], penalty: float = 2e-3, rounds: int = 200) -> OrdinalModel:
    """Fit the cumulative-link model; grades nobody has get no threshold.

    Features only add to the score: those in few texts, or hardly commoner above grade 0, are
    left out. L1-penalized gradient steps choose among the rest, then free steps set their weights.
    """
    levels = np.unique(grades)[1:]
    if len(levels) == 0:
        return OrdinalModel(np.zeros(1 << FEATURE_BITS), np.full(1, 50.0))
    flat = np.concatenate(features)
    rows = np.repeat(np.arange(len(features)), [len(f) for f in features])
    above = (grades[:, None] >= levels).astype(float)
    total = np.bincount(flat, minlength=1 << FEATURE_BITS)
    high = np.bincount(flat, above[rows, 0], minlength=1 << FEATURE_BITS)
    useful = (total >= LEAST_ROWS) & (high >= 2 * above[:, 0].mean() * total)
    rows, flat = rows[useful[flat]], flat[useful[flat]]
    used, flat = np.unique(flat, return_inverse=True)
    weights = np.zeros(len(used))
    share = np.clip(above.mean(0), 1e-3, 1 - 1e-3)
    thresholds = np.log((1 - share) / share)
    for shrink in (penalty, 0.0):
        kept = (weights > 0) | (shrink > 0)
        speed, threshold_speed = np.full(len(used), 1e-8), np.full(len(levels), 1e-8)
        for _ in range(rounds):
            score = np.bincount(rows, weights[flat], minlength=len(grades))
            error = 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -50, 50))) - above
            slope = kept * np.bincount(flat, error.sum(1)[rows], minlength=len(used)) / len(grades)
            speed += slope ** 2
            step = 0.5 / np.sqrt(speed)
            weights = np.maximum(weights - step * (slope + shrink), 0)
            slope = -error.mean(0)
            threshold_speed += slope ** 2
            thresholds = np.maximum.accumulate(thresholds - 0.5 / np.sqrt(threshold_speed) * slope)
    full = np.zeros(1 << FEATURE_BITS)
    full[used] = weights
    return OrdinalModel(full, thresholds)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", max_rows: int = MAX_FIT_ROWS) -> OrdinalModel:
    """Fit on at most ``max_rows`` labelled texts. Null labels, and labels without a text, are left out."""
    labels = labels.select(labels[id_col].cast("long").alias("__key"), labels[label_col].cast("int").alias("__toxic")) \
        .where("__key is not null and __toxic is not null").orderBy(F.xxhash64("__key"), "__key", "__toxic").limit(max_rows)
    texts = rows_with_ids(docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("string").alias("text")), "id", labels)
    sample = saved(texts.join(F.broadcast(labels), F.col("id") == F.col("__key"))
                   .select("text", (F.col("__toxic") > 0).cast("int").alias("toxic")), "labelled")

    def features(chosen=None):
        def run(batches):
            for batch in batches:
                found = pa.array([f.astype(np.int32) for f in _features(batch.column(0), chosen)], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([found, batch.column(1)], ["features", "toxic"])

        return map_texts(sample, run, "features array<int>, toxic int")

    share = sample.agg(F.avg("toxic")).first()[0] or 0.0
    useful = (features().select(F.explode("features").alias("feature"), "toxic").groupBy("feature")
              .agg(F.count("*").alias("n"), F.sum("toxic").alias("high"))
              .where((F.col("n") >= LEAST_ROWS) & (F.col("high") >= 2 * share * F.col("n"))).select("feature").toPandas())
    chosen = np.zeros(1 << FEATURE_BITS, dtype=bool)
    chosen[useful["feature"].to_numpy(dtype=np.int64)] = True
    found = features(chosen).toArrow()
    toxic = found.column("toxic").to_numpy().astype(float)
    held = [np.asarray(f.values) for f in found.column("features")]
    return fit_ordinal(severity_grades(toxic, held) if held else np.zeros(0, np.int64), held)


def score_toxicity(docs: DataFrame, model: OrdinalModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, expected_severity, toxic_probability, toxic), one row per input row.

    The expected severity is between 0 and the number of thresholds; ``toxic`` is true where a
    grade above 0 is likelier than not. Null and empty texts have no words and get the base rate.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def run(batches):
        weights, thresholds = shared.value
        chosen = weights != 0
        for batch in batches:
            scores = np.array([weights[f].sum() for f in _features(batch.column(1), chosen)])
            above = 1 / (1 + np.exp(np.clip(thresholds - scores[:, None], -50, 50))) if len(scores) else np.zeros((0, 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(above.sum(1)), pa.array(above[:, 0]), pa.array(above[:, 0] >= 0.5)],
                                             [id_col, "expected_severity", "toxic_probability", "toxic"])

    texts = docs.select(docs[id_col].cast("long").alias(id_col), docs[text_col].cast("string"))
    return map_texts(texts, run, f"`{id_col}` long, expected_severity double, toxic_probability double, toxic boolean")


def without_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the texts that the model finds toxic; every row is judged by itself, whatever its id, and all columns stay."""
    model = fit_toxicity(docs, labels, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def toxic(texts: pa.Array) -> pa.Array:
        weights, thresholds = shared.value
        scores = np.array([weights[f].sum() for f in _features(texts, weights != 0)])
        release_memory()
        return pa.array(scores >= thresholds[0] if len(scores) else np.zeros(0, bool))

    small_batches(docs.sparkSession)
    return docs.where(~F.arrow_udf(toxic, "boolean")(docs[text_col].cast("string")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected toxicity grade of every document, by a model fitted on the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, fit_toxicity(docs, read_table(spark, data_dir, "labels")))

"""Access-request profiling, encodings, folds and model-score evaluation.

access_log holds nine nominal codes per request and a decision (null while pending);
model_scores holds three models' scores per request.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import profiling, scoring
from quarry.operators.ordering import row_index
from quarry.session import work_path
from quarry.sources.sinks import write_scores
from quarry.sources.tables import ACCESS_CODES, ACCESS_FEATURES, read_table

DENSITY_COLUMNS = ["resource", "mgr_id", "role_rollup_1", "role_rollup_2"]


def access_log(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "access_log")


def labelled(spark, data_dir) -> DataFrame:
    return access_log(spark, data_dir).where(F.col("action").isNotNull())


def access_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Granted and denied counts and shares among labelled requests."""
    return profiling.class_balance(labelled(spark, data_dir), "action")


def access_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each code of every nominal column occurs among labelled requests."""
    return profiling.value_counts(labelled(spark, data_dir), ACCESS_CODES, "bigint")


def access_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins per column (decision included) over labelled requests."""
    return profiling.histograms(labelled(spark, data_dir), ["action", *ACCESS_CODES], 10)


def access_pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-dimensional bin counts for each pair of four code columns."""
    return profiling.pair_density(labelled(spark, data_dir), DENSITY_COLUMNS, 10)


def access_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the decision and the nine codes."""
    return profiling.correlation_matrix(labelled(spark, data_dir), ["action", *ACCESS_CODES])


# ---------------------------------------------------------------- encodings

def long_codes(rows: DataFrame, cols: list[str]) -> DataFrame:
    """request_id, column, value: one row per request and code column."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in cols])
    return rows.select("request_id", F.inline(pairs))


def fit_vocabulary(rows: DataFrame, cols: list[str]) -> DataFrame:
    """column, value, index: one shared index space; within a column values ascend, columns follow ``cols``.

    Numbered by one global ordering of the distinct (column number, value) pairs, so a
    column with a very large vocabulary is still spread over many tasks.
    """
    order = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i))])
    distinct = long_codes(rows, cols).select("column", "value").distinct() \
        .withColumn("_c", F.element_at(order, F.col("column")))
    indexed = row_index(distinct, ["_c", "value"], start=0, name="index")
    return indexed.select("column", "value", F.col("index").cast("int").alias("index"))


def apply_vocabulary(rows: DataFrame, vocabulary: DataFrame, cols: list[str]) -> DataFrame:
    """request_id, column, value, index; values outside the vocabulary give no row."""
    return long_codes(rows, cols).join(vocabulary, ["column", "value"]) \
        .select("request_id", "column", "value", "index")


def access_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator positions of the eight codes in one vocabulary fitted on all requests."""
    rows = access_log(spark, data_dir)
    return apply_vocabulary(rows, fit_vocabulary(rows, ACCESS_FEATURES), ACCESS_FEATURES)


def cross_columns(cols: list[str], degrees=(2, 3)) -> list[tuple[str, ...]]:
    return [combo for d in degrees for combo in combinations(cols, d)]


def crossed(rows: DataFrame, cols: list[str], degrees=(2, 3), keep: str = "request_id") -> DataFrame:
    """``keep``, degree, combo, value: one category per column combination ('a+b', 'code:code')."""
    cells = F.array(*[F.struct(F.lit(len(c)).alias("degree"), F.lit("+".join(c)).alias("combo"),
                               F.concat_ws(":", *[F.col(x).cast("string") for x in c]).alias("value"))
                      for c in cross_columns(cols, degrees)])
    return rows.select(keep, F.inline(cells))


def access_crossed_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often every crossed category occurs, over all and over labelled requests: the size of a crossed encoding."""
    cells = crossed(access_log(spark, data_dir), ACCESS_FEATURES, keep="action")
    return cells.groupBy("degree", "combo", "value").agg(F.count("*").alias("n"), F.count("action").alias("n_labelled"))


def access_cross_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair and triple of the eight codes as a new category per request."""
    return crossed(access_log(spark, data_dir), ACCESS_FEATURES)


def access_approx_distinct_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values per code column from mergeable theta sketches in one pass."""
    rows = access_log(spark, data_dir)
    sketches = [F.theta_sketch_estimate(F.theta_sketch_agg(F.col(c), 14)).alias(c) for c in ACCESS_CODES]
    wide = rows.agg(*sketches)
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("estimate"))
                      for c in ACCESS_CODES])
    return wide.select(F.inline(pairs))


def access_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten folds of labelled requests that keep the class shares."""
    rows = labelled(spark, data_dir).select("request_id", "action")
    return scoring.stratified_folds(rows, "action", "request_id", 10).select("request_id", "action", "fold")


# ---------------------------------------------------------------- model scores

def labelled_scores(spark, data_dir) -> DataFrame:
    scores = read_table(spark, data_dir, "model_scores")
    labels = labelled(spark, data_dir).select("request_id", F.col("action").alias("label"))
    return scores.join(labels, "request_id")


def model_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's false and true positive rates at every distinct score on labelled requests."""
    return scoring.roc_curve(labelled_scores(spark, data_dir), ["model"])


def model_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's exact ROC AUC on labelled requests, ties counted as half."""
    return scoring.roc_auc(labelled_scores(spark, data_dir), ["model"])


def pending_scores(spark, data_dir) -> DataFrame:
    pending = access_log(spark, data_dir).where(F.col("action").isNull()).select("request_id")
    return read_table(spark, data_dir, "model_scores").join(pending, "request_id", "left_semi")


def access_rank_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-average blend of the three models' scores for pending requests, scaled to [0, 1]."""
    return scoring.rank_average(pending_scores(spark, data_dir))


# ---------------------------------------------------------------- weighted blends

MODELS = ["logistic", "boosted", "forest"]
BLENDS = [(a, b, 100 - a - b) for a in range(0, 101, 10) for b in range(0, 101 - a, 10)]


def blended(scores: DataFrame, blends: list[tuple[int, int, int]]) -> DataFrame:
    """request_id, one column of whole percents per model, score: the weighted mean of the three models, for requests that all of them score."""
    wide = scores.groupBy("request_id").agg(*[F.max(F.when(F.col("model") == m, F.col("score"))).alias(m) for m in MODELS]).dropna()
    weights = F.array(*[F.struct(*[F.lit(w).alias(f"{m}_pct") for m, w in zip(MODELS, blend)]) for blend in blends])
    each = wide.select("*", F.inline(weights))
    mean = sum((F.col(f"{m}_pct") * F.col(m) for m in MODELS), F.lit(0.0)) / 100
    return each.select("request_id", *[f"{m}_pct" for m in MODELS], F.round(mean, 9).alias("score"))


def blend_weights(scores: DataFrame, requests: DataFrame, path: str | None = None) -> DataFrame:
    """AUC of every weighting on labelled requests, all in one grouped pass; pending requests are scored with the best and written to ``path``."""
    spark, percents = scores.sparkSession, [f"{m}_pct" for m in MODELS]
    judged = blended(scores, BLENDS).join(requests.where("action is not null").select("request_id", F.col("action").alias("label")), "request_id")
    aucs = {tuple(r[c] for c in percents): r["auc"] for r in scoring.roc_auc(judged, percents).collect()}
    known = [b for b in BLENDS if aucs.get(b) is not None]
    best = max(known, key=lambda b: (round(aucs[b], 9), b)) if known else None
    if path and best:
        pending = requests.where("action is null").select("request_id")
        write_scores(blended(scores, [best]).join(pending, "request_id", "left_semi"), path, "Id", "Action")
    return spark.createDataFrame([(*b, aucs.get(b), b == best) for b in BLENDS], "logistic_pct int, boosted_pct int, forest_pct int, auc double, best boolean")


def access_blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weights with which the three models' scores are best averaged, in steps of ten percent."""
    return blend_weights(read_table(spark, data_dir, "model_scores"), access_log(spark, data_dir), work_path(spark, "blend-scores"))

"""Access-decision models with fixed settings: boosted trees, a random forest, and the blend of both with logistic regression.

Labelled requests (action not null) train; pending requests are scored. Tree models take the eight
codes as numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import scoring
from quarry.plans.access_search import logistic_starter, pending_boosted_scores, pending_forest_scores
from quarry.session import checkpoint_root, work_path
from quarry.sources.sinks import write_scores


def access_boosted_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending requests scored by boosted trees: 155 rounds, depth 8, rate 0.3, 45% of features per tree."""
    return _written(pending_boosted_scores(spark, data_dir), work_path(spark, "boosted-predictions"))


def access_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending requests scored by a 2,000-tree entropy forest."""
    return _written(pending_forest_scores(spark, data_dir), work_path(spark, "forest-predictions"))


def _written(scores: DataFrame, path: str) -> DataFrame:
    """``scores`` computed once and written as CSV."""
    checkpoint_root(scores.sparkSession)
    scores = scores.checkpoint()
    write_scores(scores, path, "Id", "Action")
    return scores


def ensemble(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Logistic, boosted and forest scores of pending requests blended by rank average."""
    parts = {
        "logistic": logistic_starter(spark, data_dir)[0],
        "boosted": pending_boosted_scores(spark, data_dir),
        "forest": pending_forest_scores(spark, data_dir),
    }
    scores = None
    for name, p in parts.items():
        part = p.select(F.lit(name).alias("model"), "request_id", "score")
        scores = part if scores is None else scores.unionByName(part)
    checkpoint_root(spark)
    scores = scores.checkpoint()
    blended = scoring.rank_average(scores)
    if out_dir:
        scores.write.mode("overwrite").partitionBy("model").parquet(f"{out_dir}/model_scores")
        write_scores(blended, f"{out_dir}/blend", "Id", "Action")
    return blended


def access_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three access models' pending-request scores blended by rank average."""
    return ensemble(spark, data_dir, work_path(spark, "access-ensemble"))

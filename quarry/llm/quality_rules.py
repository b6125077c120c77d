"""Text quality as a sparse ensemble of readable rules over text statistics.

Shallow trees are grown on labelled texts, every path from a root becomes a conjunction of
conditions on statistics, and an L1-penalized logistic regression keeps the rules that matter and
weighs them. The result is a list of (conditions, weight) that compiles to one Spark column
expression, so whole corpora are scored by built-in functions alone.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import read_table, rows_with_ids, saved

#: At most this many labelled texts are used to fit the rules, those with the smallest id hashes.
MAX_FIT_ROWS = 20_000
TREES, DEPTH, PENALTY = 20, 3, 0.002

Rule = tuple[tuple[str, bool, float], ...]


class RuleEnsemble(NamedTuple):
    """Rules as conditions (statistic, is at most, threshold), their weights, and the base score."""

    rules: list[Rule]
    weights: list[float]
    base: float


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text; all are 0 for an empty one."""
    chars, words = F.length(text), F.regexp_count(text, F.lit(r"\S+"))
    share = lambda part, whole: F.coalesce(part / F.nullif(whole, F.lit(0)), F.lit(0.0))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    pieces = F.split(text, r"\s+")
    return {
        "chars": chars.cast("double"),
        "word_length": share(chars, words),
        "distinct_words": share(F.size(F.array_distinct(pieces)), F.size(pieces)) * F.signum(chars),
        "capitals": share(count("[A-Z]"), chars),
        "digits": share(count("[0-9]"), chars),
        "marks": share(count(r"[#$%&*|!<>{}=_~^\\]"), chars),
        "stops": share(count("[.,;:?]"), words),
        "lines": share(count("\n"), words),
    }


def _paths(node, names: list[str], path: Rule = ()):
    """Every inner and outer node's path of conditions below the root."""
    if path:
        yield path
    if node.getClass().getSimpleName() == "InternalNode":
        name, limit = names[node.split().featureIndex()], node.split().threshold()
        yield from _paths(node.leftChild(), names, (*path, (name, True, limit)))
        yield from _paths(node.rightChild(), names, (*path, (name, False, limit)))


def _holds(rule: Rule) -> Column:
    found = F.lit(True)
    for name, at_most, limit in rule:
        found = found & (F.col(name) <= limit if at_most else F.col(name) > limit)
    return found


def fit_rules(labelled: DataFrame, names: list[str], label_col: str = "label") -> RuleEnsemble:
    """Fit on a table of statistics and 0/1 labels. With fewer than two classes no rule is found."""
    share = labelled.agg(F.avg(label_col)).first()[0]
    if share in (None, 0.0, 1.0):
        return RuleEnsemble([], [], {None: 0.0, 0.0: -5.0, 1.0: 5.0}[share])
    balance = F.when(F.col(label_col) == 1, 0.5 / share).otherwise(0.5 / (1 - share))
    table = saved(labelled.select(*names, F.col(label_col).cast("double").alias("label"), balance.alias("weight")), "statistics")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7, weightCol="weight", featureSubsetStrategy="onethird").fit(
        table.select(array_to_vector(F.array(*names)).alias("features"), "label", "weight"))
    rules = sorted({rule for tree in forest.trees for rule in _paths(tree._call_java("rootNode"), names)})
    held = F.array(*[_holds(r).cast("double") for r in rules])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=60).fit(
        table.select(array_to_vector(held).alias("features"), "label"))
    chosen = [(r, float(w)) for r, w in zip(rules, lasso.coefficients) if w]
    return RuleEnsemble([r for r, _ in chosen], [w for _, w in chosen], float(lasso.intercept))


def score(ensemble: RuleEnsemble) -> Column:
    """The chance of label 1, as an expression over columns named like the statistics."""
    total = F.lit(ensemble.base)
    for rule, weight in zip(ensemble.rules, ensemble.weights):
        total = total + F.when(_holds(rule), weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def with_statistics(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(docs[id_col].alias("__id"), *[c.alias(n) for n, c in statistics(F.coalesce(docs[text_col], F.lit(""))).items()])


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", max_rows: int = MAX_FIT_ROWS) -> DataFrame:
    """(id, score, predicted), one row per row of ``docs``, by rules fitted on at most ``max_rows`` of ``labels``.

    Null and empty texts get the score of their statistics, all zero. Null labels are left out.
    """
    labels = labels.select(labels[id_col].alias("__key"), labels[label_col].cast("int").alias("label")) \
        .where("__key is not null and label is not null").orderBy(F.xxhash64("__key"), "__key", "label").limit(max_rows)
    known = with_statistics(rows_with_ids(docs, id_col, labels), id_col, text_col)
    names = [c for c in known.columns if c != "__id"]
    ensemble = fit_rules(known.join(F.broadcast(labels), F.col("__id") == F.col("__key")), names)
    return (with_statistics(docs, id_col, text_col).select(F.col("__id").alias(id_col), score(ensemble).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out from fitting to measure accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scored = score_quality(read_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")

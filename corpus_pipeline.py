"""Turn the raw documents into packed training sequences, one stage after the other.

Each stage takes (spark, docs, data_dir), works on everything its predecessor kept and returns a
table; ``run`` writes it as Parquet and reads it again for the next one.

1. toxicity: documents that an ordinal toxicity model rejects are removed.
2. exact copies: of documents equal but for white space, the longest stays.
3. near copies: of documents that share 80% of their five-word sequences, directly or through
   others, the one with the smallest id stays.
4. secrets: passwords, tokens and keys in the texts are masked; every document stays.
5. packing: texts are tokenized and packed into sequences of 1,024 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.exact_dedup import WHITE_SPACE, equal_texts
from quarry.llm.jaccard_join import similar_groups
from quarry.llm.packing import packed_texts
from quarry.llm.secret_scan import mask_secrets
from quarry.llm.tables import read_table, rows_with_ids, rows_without_ids, saved
from quarry.llm.toxicity import without_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_toxic(docs, read_table(spark, data_dir, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Rows that share an id are told apart by their texts; of equal ones the longest stays, once."""
    found = saved(equal_texts(docs), "copies")
    repeated = saved(found.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated_ids")
    single = rows_without_ids(docs, "doc_id", found.where("not kept").select("doc_id").union(repeated))
    digest = F.sha2(F.translate(F.coalesce("text", F.lit("")), WHITE_SPACE.decode(), ""), 256)
    kept = found.where("kept").select(F.col("doc_id").alias("__id"), F.col("text_sha256").alias("__sha")).distinct()
    rows = rows_with_ids(docs, "doc_id", repeated).withColumn("__digest", digest)
    rows = rows.join(kept, (rows["doc_id"] == kept["__id"]) & (rows["__digest"] == kept["__sha"]), "left_semi")
    once = rows.groupBy("doc_id", "__digest").agg(F.max_by(F.struct(*docs.columns), F.struct(F.length("text"), "text")).alias("row"))
    return single.unionByName(once.select("row.*"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Rows that share an id, or have none, are told apart by numbers of their own."""
    key = "doc_id"
    if docs.groupBy(key).count().where("doc_id is null or count > 1").limit(1).count():
        key = "__row"
        docs = saved(docs.withColumn(key, F.monotonically_increasing_id()), "rows")
    groups = similar_groups(docs, key)
    kept = rows_without_ids(docs, key, groups.where(groups[key] != groups["component_id"]).select(key))
    return kept.drop("__row")


def mask_secret_values(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``n_chars`` follows the changed texts."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packed_texts(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_copies", remove_copies),
    ("near_copies", remove_near_copies),
    ("secrets", mask_secret_values),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; returns the packed pieces with their token ids."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs

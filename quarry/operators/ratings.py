"""Operators on the ratings log and the film catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.tables import GENRE_COUNT, GENRE_FLAGS

PAIR = ["user_id", "item_id"]


def genre_list(movies: DataFrame) -> DataFrame:
    """item_id, title, genres (ascending flag positions equal to 1), n_genres."""
    flags = F.array(*[F.col(f) for f in GENRE_FLAGS])
    genres = F.array_compact(F.transform(flags, lambda v, i: F.when(v == 1, i.cast("int"))))
    return movies.select("item_id", "title", genres.alias("genres")) \
        .withColumn("n_genres", F.size("genres").cast("int"))


def latest_versions(ratings: DataFrame) -> DataFrame:
    """One row per (user_id, item_id): the row with the greatest seq, and n_versions.

    Replays are identical rows sharing a seq, so counting distinct seq values counts
    re-ratings only. Replays collapse before the one shuffle on the pair.
    """
    return ratings.groupBy(*PAIR).agg(F.max_by("rating", "seq").alias("rating"), F.max_by("ts", "seq").alias("ts"), F.max("seq").alias("seq"),
                                      F.size(F.collect_set("seq")).alias("n_versions"))


def flag_known_items(current: DataFrame, movies: DataFrame) -> DataFrame:
    """Add known_item = whether item_id exists in movies (item_id is unique there)."""
    known = movies.select("item_id", F.lit(True).alias("_known"))
    return current.join(known, "item_id", "left") \
        .select(*current.columns, F.coalesce("_known", F.lit(False)).alias("known_item"))


def merge_versions(versions: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of log rows into a table of distinct (user_id, item_id, seq) versions.

    The version table is what makes merges idempotent: a replayed row adds no version,
    so merging a batch twice changes nothing and merging in pieces equals one run.
    """
    cols = ["user_id", "item_id", "seq", "rating", "ts"]
    return versions.select(*cols).unionByName(batch.select(*cols)).dropDuplicates(["user_id", "item_id", "seq"])


def validate_answers(answers: DataFrame) -> DataFrame:
    """Add status ('rated', 'unseen', 'invalid') and rating to typed answers in rating_text.

    After trimming ASCII spaces and tabs, a valid answer is an optional sign and ASCII
    digits whose value is 0 to 5; 0 means the film was not seen.
    """
    text = F.regexp_replace(F.col("rating_text"), r"^[ \t]+|[ \t]+\z", "")
    pattern = r"^([+-]?)([0-9]+)\z"
    well_formed = F.coalesce(text.rlike(pattern), F.lit(False))
    digits = F.regexp_replace(F.regexp_extract(text, pattern, 2), "^0+", "")
    magnitude = F.when(digits == "", F.lit(0)).when(F.length(digits) <= 2, digits.cast("int")).otherwise(F.lit(99))
    negative = F.regexp_extract(text, pattern, 1) == "-"
    value = F.when(negative & (magnitude != 0), F.lit(-1)).otherwise(magnitude)
    valid = well_formed & value.between(0, 5)
    status = F.when(~valid, F.lit("invalid")).when(value == 0, F.lit("unseen")).otherwise(F.lit("rated"))
    return answers.withColumn("status", status) \
        .withColumn("rating", F.when(valid, value).cast("int"))


def genre_grid(viewers: DataFrame) -> DataFrame:
    """user_id, age, genre: every viewer with every genre 0..18 (a generator, not a join)."""
    return viewers.select("user_id", "age", F.explode(F.sequence(F.lit(0), F.lit(GENRE_COUNT - 1))).alias("genre"))

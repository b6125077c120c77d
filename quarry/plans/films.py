"""Film-rating jobs: the current ratings table, genre profiles, load-order splits and new users' answers.

The ratings log can be very large and skewed (one film holds about a tenth of all
rows, a few raters are heavy, a row may be replayed many times). Aggregations here key
on (user, film) pairs or aggregate map-side first; orderings over the whole log go
through ``row_index`` (range partitioning on a unique key, never one task); joins to
the viewer and film dimensions are left to the planner, which broadcasts them only
below its size threshold and otherwise uses a sort-merge join that adaptive execution
splits when one film is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import seeded_hash
from quarry.operators.ordering import row_index
from quarry.operators.ratings import (PAIR, flag_known_items, genre_grid, genre_list, latest_versions,
                                      validate_answers)
from quarry.session import checkpoint_root, work_path
from quarry.sources.tables import read_table

LOG_COLUMNS = ["user_id", "item_id", "rating", "ts", "seq"]


def _ratings(spark, data_dir):
    return read_table(spark, data_dir, "ratings")


def _movies(spark, data_dir):
    return read_table(spark, data_dir, "movies")


# ---------------------------------------------------------------- catalogue and current table

def movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each film with the ascending list of its genre numbers."""
    return genre_list(_movies(spark, data_dir))


def current_table(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Latest version of every (user, film) pair, flagged when the film is unknown."""
    current = latest_versions(ratings)
    return flag_known_items(current, movies).select(
        "user_id", "item_id", "rating", "ts", "seq", "n_versions", "known_item")


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rating per viewer and film: the latest load wins, replays removed, unknown films flagged."""
    return current_table(_ratings(spark, data_dir), _movies(spark, data_dir))


def log_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings of films present in the catalogue: user_id, item_id, rating."""
    current = latest_versions(_ratings(spark, data_dir))
    known = _movies(spark, data_dir).select("item_id")
    return current.join(known, "item_id", "left_semi").select("user_id", "item_id", "rating")


def enriched(ratings: DataFrame, viewers: DataFrame, movies: DataFrame) -> DataFrame:
    """user_id, age, item_id, genre, rating: current ratings of known viewers and films, one row per genre."""
    current = latest_versions(ratings).select("user_id", "item_id", "rating")
    films = genre_list(movies).select("item_id", F.explode("genres").alias("genre"))
    return current.join(viewers.select("user_id", "age"), "user_id") \
        .join(films, "item_id") \
        .select("user_id", "age", "item_id", "genre", "rating")


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current rating joined to the viewer's age and to every genre of the film."""
    return enriched(_ratings(spark, data_dir), read_table(spark, data_dir, "viewers"), _movies(spark, data_dir))


def profile(enriched_rows: DataFrame, viewers: DataFrame) -> DataFrame:
    """user_id, genre, age, n, total for every viewer and every genre, zeros included."""
    sums = enriched_rows.groupBy("user_id", "genre").agg(F.count(F.lit(1)).alias("n"),
                                                         F.sum("rating").cast("bigint").alias("total"))
    return genre_grid(viewers).join(sums, ["user_id", "genre"], "left").select(
        "user_id", "genre", "age",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"))


def _profile(spark, data_dir):
    viewers = read_table(spark, data_dir, "viewers")
    return profile(enriched(_ratings(spark, data_dir), viewers, _movies(spark, data_dir)), viewers)


def genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum of every viewer's current ratings per genre, all 19 genres per viewer."""
    return _profile(spark, data_dir).select("user_id", "genre", "n", "total")


def affinity(profile_rows: DataFrame) -> DataFrame:
    mean = F.when(F.col("n") == 0, F.lit(0.0)).otherwise(F.col("total") / F.col("n"))
    return profile_rows.select("user_id", "genre", "age", mean.alias("mean_rating"))


def genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every viewer's age and mean rating of each genre, 0.0 where nothing was rated."""
    return affinity(_profile(spark, data_dir))


# ---------------------------------------------------------------- load-order splits

def _with_row_key(ratings: DataFrame) -> DataFrame:
    """Add _uid, unique per row, so copies of a replayed row have distinct sort keys and spread out."""
    return ratings.select(*LOG_COLUMNS, F.monotonically_increasing_id().alias("_uid"))


def load_order(ratings: DataFrame, with_total: bool = False):
    """idx = 1..n over the log in ascending seq; copies of a row take consecutive numbers."""
    return row_index(_with_row_key(ratings), ["seq", "_uid"], start=1, name="idx", with_total=with_total)


def ratings_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings log numbered consecutively in load order."""
    return load_order(_ratings(spark, data_dir)).select("idx", *LOG_COLUMNS)


def block_folds(ratings: DataFrame, k: int = 5) -> DataFrame:
    """fold, split, row: k consecutive equal test blocks in load order, each with its base set."""
    indexed, n = load_order(ratings, with_total=True)
    block = F.floor((F.col("idx") - 1) * k / F.lit(max(n, 1))).cast("int") + 1
    folds = indexed.withColumn("_block", block).withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(k))))
    return folds.select(F.col("fold").cast("int").alias("fold"),
                        F.when(F.col("_block") == F.col("fold"), "test").otherwise("base").alias("split"),
                        *LOG_COLUMNS)


def rating_block_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold evaluation sets: five consecutive equal test blocks of the log, each with its base."""
    return block_folds(_ratings(spark, data_dir), 5)


def user_positions(ratings: DataFrame) -> DataFrame:
    """Add r = 1, 2, ... within each user in load order.

    Numbered by one global ordering on (user_id, seq, row key), then made relative to
    each user's first number; a heavy rater is spread over many range partitions instead
    of being sorted in one task.
    """
    indexed = row_index(_with_row_key(ratings), ["user_id", "seq", "_uid"], start=1, name="_g")
    first = indexed.groupBy("user_id").agg(F.min("_g").alias("_first"))
    return indexed.join(first, "user_id").withColumn("r", F.col("_g") - F.col("_first") + 1)


def user_holdout(ratings: DataFrame, variants=(("ua", 1, 10), ("ub", 11, 20))) -> DataFrame:
    """variant, split, row: per user, rows numbered start..stop in load order are test."""
    positioned = user_positions(ratings)
    spec = F.array(*[F.struct(F.lit(v).alias("v"), F.lit(a).alias("a"), F.lit(b).alias("b")) for v, a, b in variants])
    out = positioned.withColumn("_var", F.explode(spec))
    is_test = F.col("r").between(F.col("_var.a"), F.col("_var.b"))
    return out.select(F.col("_var.v").alias("variant"),
                      F.when(is_test, "test").otherwise("base").alias("split"), *LOG_COLUMNS)


def rating_user_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per viewer, the first ten ratings (ua) or ratings 11 to 20 (ub) in load order as test sets."""
    return user_holdout(_ratings(spark, data_dir))


def numbered_holdout(ratings: DataFrame, variants=(("ua", 1, 10), ("ub", 11, 20))) -> DataFrame:
    """variant, split, test_no, row: as ``user_holdout``, with each variant's test rows numbered in load order over all viewers.

    The rows up to a number are the test set that a limit of as many rows would leave.
    """
    checkpoint_root(ratings.sparkSession)
    positioned, found = user_positions(ratings).checkpoint(), None
    for variant, start, stop in variants:
        held = F.col("r").between(start, stop)
        test = row_index(positioned.where(held), ["seq", "_uid"], start=1, name="test_no").withColumn("split", F.lit("test"))
        base = positioned.where(~held).withColumn("test_no", F.lit(None).cast("long")).withColumn("split", F.lit("base"))
        part = test.unionByName(base).select(F.lit(variant).alias("variant"), "split", "test_no", *LOG_COLUMNS)
        found = part if found is None else found.unionByName(part)
    return found


def rating_user_holdout_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per viewer, ratings 1 to 10 (ua) or 11 to 20 (ub) in load order as test sets, numbered so that any limit can be read off."""
    return numbered_holdout(_ratings(spark, data_dir))


# ---------------------------------------------------------------- new users

def prompt_films(movies: DataFrame, n: int = 10, seed: int = 0) -> DataFrame:
    """rank, item_id, title: n distinct films in seeded-hash order (a bounded top-n, no full sort)."""
    keyed = movies.select("item_id", "title", seeded_hash(seed, F.col("item_id")).alias("_h"))
    top = keyed.orderBy("_h", "item_id").limit(n)
    from pyspark.sql import Window
    return top.select(F.row_number().over(Window.orderBy("_h", "item_id")).cast("int").alias("rank"),
                      "item_id", "title")


def rating_prompt_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten distinct random films, repeatable by seed, to show new users for rating."""
    return prompt_films(_movies(spark, data_dir), 10, 0)


def personal_ratings_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each typed answer of new users with status rated / unseen / invalid and its value."""
    answers = read_table(spark, data_dir, "new_ratings")
    return validate_answers(answers).select("entry_id", "user_id", "item_id", "rating_text", "status", "rating")


def personal_ratings(new_ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """user_id, item_id, rating: each new user's latest valid answer per film when it is a rating."""
    valid = validate_answers(new_ratings).where(F.col("status") != "invalid")
    latest = valid.groupBy(*PAIR).agg(
        F.max_by(F.struct("status", "rating"), F.struct("entered_at", "entry_id")).alias("_a"))
    rated = latest.where(F.col("_a.status") == "rated").select(*PAIR, F.col("_a.rating").alias("rating"))
    return rated.join(movies.select("item_id"), "item_id", "left_semi").select(*PAIR, "rating")


def training_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_id, item_id, rating, origin: log ratings of known films plus new users' ratings."""
    log = log_ratings(spark, data_dir).withColumn("origin", F.lit("log"))
    personal = personal_ratings(read_table(spark, data_dir, "new_ratings"), _movies(spark, data_dir)) \
        .withColumn("origin", F.lit("personal"))
    return log.unionByName(personal)


def new_ratings_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings log and new users' valid ratings as one tagged training table."""
    return training_ratings(spark, data_dir)


# ---------------------------------------------------------------- audience segments

SEGMENTS = 16
SEGMENT_ROUNDS = 50
SEGMENT_SEED = 0
# Age differences weigh three times as much as rating differences.
SEGMENT_WEIGHTS = {"age": 3.0, "rating": 1.0}


def segments(points: DataFrame, k: int = SEGMENTS, rounds: int = SEGMENT_ROUNDS, seed: int = SEGMENT_SEED) -> DataFrame:
    """genre, cluster, age, rating, n_users, ages from points user_id, genre, age, rating.

    Viewers at one point are one row, aggregated and saved once for seeds, rounds and the final assignment. Seeds are each
    genre's first k points in seeded-hash order of their viewers.
    """
    from quarry.operators.clustering import kmeans, nearest, seed_first

    checkpoint_root(points.sparkSession)
    dims, key = ["age", "rating"], F.struct(seeded_hash(seed, F.col("user_id")), F.col("user_id"))
    distinct = points.groupBy("genre", *dims).agg(F.count("*").alias("_n"), F.min(key).alias("_first")).checkpoint()
    seeds = seed_first(distinct, ["genre"], dims, "_first", k)
    centres = kmeans(distinct, seeds, ["genre"], dims, SEGMENT_WEIGHTS, {"age"}, rounds, count="_n")
    assigned = nearest(distinct, centres, ["genre"], dims, weights=SEGMENT_WEIGHTS)
    by_age = assigned.groupBy("genre", "cluster", "age").agg(F.sum("_n").alias("_n"))
    sizes = by_age.groupBy("genre", "cluster").agg(
        F.sum("_n").alias("n_users"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col("age"), F.col("_n"))))).alias("ages"))
    return centres.join(sizes, ["genre", "cluster"]).select(
        F.col("genre").cast("int").alias("genre"), F.col("cluster").cast("int").alias("cluster"),
        F.col("age").cast("int").alias("age"), F.col("rating").alias("rating"),
        F.col("n_users").cast("bigint").alias("n_users"), "ages")


def audience_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers clustered per genre by age and mean rating of that genre; centre, size and age histogram."""
    points = genre_affinity(spark, data_dir).select("user_id", "genre", "age", F.col("mean_rating").alias("rating"))
    return segments(points)


def report_texts(found: DataFrame, genres: DataFrame) -> DataFrame:
    """genre, name, n_segments, n_users, report: one text per genre on its segments, by ascending age of their centres."""
    ages = F.array_join(F.transform(F.array_sort(F.map_entries("ages")), lambda a: F.concat_ws(": ", a["key"].cast("string"), a["value"].cast("string"))), ", ")
    text = F.format_string("Total users under centroid [%d, %.6f, %d]: %d\nAll ages represented: {%s}\nOn average, these users rated this genre %.6f/5 stars.\n\n",
                           "age", "rating", "cluster", "n_users", ages, "rating")
    lines = F.array_sort(F.collect_list(F.struct("age", "cluster", text.alias("text"))))
    per_genre = found.groupBy("genre").agg(F.count("*").cast("int").alias("n_segments"), F.sum("n_users").alias("n_users"),
                                           F.array_join(F.transform(lines, lambda s: s["text"]), "").alias("report"))
    return per_genre.join(genres, "genre").select("genre", "name", "n_segments", "n_users", "report")


def segment_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text report per genre with each audience segment's centre, size and ages; each is also written as a text file of its own."""
    checkpoint_root(spark)
    reports = report_texts(audience_segments(spark, data_dir), read_table(spark, data_dir, "genres")).checkpoint()
    # The writer ends each file with a line feed of its own.
    texts = reports.select("genre", F.expr("left(report, length(report) - 1)").alias("report")).repartition("genre")
    texts.write.partitionBy("genre").text(work_path(spark, "segment-reports"))
    return reports

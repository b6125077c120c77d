import pytest

from quarry.operators.ordering import row_index

JOBS = ["movie_genres", "current_ratings", "ratings_load_order", "enrich_ratings", "genre_profile",
        "genre_affinity", "rating_block_folds", "rating_user_holdout", "rating_prompt_films",
        "personal_ratings_validate", "new_ratings_merge", "rating_user_holdout_capped"]


def test_row_index_ignores_partitioning(spark):
    df = spark.range(0, 1000).selectExpr("id", "(id * 7919) % 1000 AS k")
    for parts in (1, 3, 17):
        got = row_index(df.repartition(parts), ["k", "id"], start=1, partitions=parts)
        rows = sorted((r.k, r.idx) for r in got.collect())
        assert [i for _, i in rows] == list(range(1, 1001))


def test_validate_answers(spark):
    from quarry.operators.ratings import validate_answers
    texts = ["0", "5", "6", "2.5", "x", "", " 4", "4 ", "05", "٤", None, "-1", "+3", "\t2\t", "-0", "10"]
    df = spark.createDataFrame([(t,) for t in texts], "rating_text string")
    got = [(r.status, r.rating) for r in validate_answers(df).collect()]
    assert got == [("unseen", 0), ("rated", 5), ("invalid", None), ("invalid", None), ("invalid", None),
                   ("invalid", None), ("rated", 4), ("rated", 4), ("rated", 5), ("invalid", None),
                   ("invalid", None), ("invalid", None), ("rated", 3), ("rated", 2), ("unseen", 0),
                   ("invalid", None)]


def test_affinity_example(spark):
    from quarry.plans.films import affinity, enriched, profile
    ratings = spark.createDataFrame([(1, 10, 4, None, 1), (1, 11, 5, None, 2), (1, 11, 5, None, 2)],
                                    "user_id long, item_id long, rating int, ts timestamp, seq long")
    viewers = spark.createDataFrame([(1, 30, "M", "x", "1")], "user_id long, age int, gender string, occupation string, zip string")
    flags = {10: {1, 2}, 11: {1}}
    rows = [(i, "t", None, None, None, *[1 if g in flags[i] else 0 for g in range(19)]) for i in flags]
    from quarry.sources.tables import SCHEMAS
    movies = spark.createDataFrame(rows, SCHEMAS["movies"])
    got = {r.genre: r.mean_rating for r in affinity(profile(enriched(ratings, viewers, movies), viewers)).collect()}
    assert got[1] == 4.5 and got[2] == 4.0 and got[3] == 0.0 and len(got) == 19

"""Writers: exact round trips through the written files."""
import os
import tempfile

from quarry.operators.ratings import merge_versions
from quarry.plans import films
from quarry.sources.tables import read_table
from tests.conftest import rows_of, sf_dir


def _tmp():
    return tempfile.mkdtemp(prefix="qsink-")


def test_version_merge_is_idempotent_and_incremental(spark):
    d = sf_dir("odd")
    ratings = read_table(spark, d, "ratings")
    movies = read_table(spark, d, "movies")
    empty = ratings.limit(0)
    a, b = ratings.where("seq % 2 = 0"), ratings.where("seq % 2 = 1")
    once = merge_versions(merge_versions(empty, a), b)
    twice = merge_versions(once, b)
    whole = films.current_ratings(spark, d)
    for versions in (once, twice):
        got = films.current_table(versions.select("user_id", "item_id", "rating", "ts", "seq"), movies)
        assert rows_of(got.toPandas()) == rows_of(whole.toPandas())

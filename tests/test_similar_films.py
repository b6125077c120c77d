"""Similar films and segment reports."""
import numpy as np
import pyarrow as pa
import pytest

from quarry.operators import similarity
from quarry.plans import films
from tests.conftest import  sf_dir


def test_one_person_who_rates_everything(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_ITEMS", 16)
    ratings = spark.createDataFrame([(1, i, 1 + i % 5) for i in range(50)] + [(2, 0, 5), (2, 1, 1)], "user_id long, item_id long, rating int")
    found = {(r.item_id, r["rank"]): r for r in similarity.similar_items(ratings, 3).collect()}
    assert len(found) == 150
    assert [found[7, r].similar_item_id for r in (1, 2, 3)] == [2, 3, 4] and found[7, 1].similarity == 1.0
    assert found[0, 1].similar_item_id == 1 and found[0, 1].n_common == 2 and np.isclose(found[0, 1].similarity, 7 / np.sqrt(26 * 5))
    assert similarity.similar_items(ratings.limit(0)).count() == 0


def test_reports_list_every_segment(spark):
    d = sf_dir("sf0.001")
    segments = {}
    for r in films.audience_segments(spark, d).collect():
        segments.setdefault(r.genre, []).append(r)
    reports = films.segment_reports(spark, d).collect()
    assert {r.genre for r in reports} == set(segments) and len(reports) == 19
    for r in reports:
        own = sorted(segments[r.genre], key=lambda s: (s.age, s.cluster))
        blocks = r.report.split("\n\n")
        assert blocks.pop() == "" and len(blocks) == r.n_segments == len(own) and r.n_users == sum(s.n_users for s in own)
        for text, s in zip(blocks, own):
            ages = ", ".join(f"{a}: {n}" for a, n in sorted(s.ages.items()))
            assert text.split("\n")[1] == f"All ages represented: {{{ages}}}"
            assert text.startswith(f"Total users under centroid [{s.age}, ") and text.split("\n")[0].endswith(f", {s.cluster}]: {s.n_users}")


def test_ratings_go_only_where_their_person_rated_something_else():
    """A hundred people who each know one block of items send every rating once, however many blocks there are."""
    people = np.repeat(np.arange(100), 3)
    ratings = pa.RecordBatch.from_arrays([pa.array(people), pa.array(people * 10 + np.tile([0, 4, 7], 100)), pa.array(np.full(300, 5))], ["user_id", "place", "rating"])
    sent = [row for batch in similarity._packed_ratings(10, 100)([ratings]) for row in batch.to_pylist()]
    assert sum(row["ahead"] for row in sent) == sum(len(row["column"]) // 2 for row in sent) == 300
    assert {(row["low"], row["high"]) for row in sent} == {(b, b) for b in range(100)}

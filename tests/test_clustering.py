"""K-means jobs checked against a plain NumPy implementation of the same rules."""
import hashlib
import math

import numpy as np
import pytest

from quarry.operators.clustering import kmeans, nearest
from quarry.plans import films, images
from tests.conftest import duck, sf_dir


def H(seed, key):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) / 2 ** 32


def lloyd(points, centres, weights, floor_mask, rounds, stop):
    pts = np.asarray(points, dtype=float)
    c = np.asarray(centres, dtype=float)
    w = np.asarray(weights, dtype=float)
    for _ in range(rounds):
        d2 = (((pts[:, None, :] - c[None, :, :]) ** 2) * w).sum(axis=2)
        a = d2.argmin(axis=1)
        new = c.copy()
        for j in range(len(c)):
            m = pts[a == j]
            if len(m):
                mean = m.mean(axis=0)
                new[j] = [math.floor(v) if f else v for v, f in zip(mean, floor_mask)]
        moved = not np.array_equal(new, c)
        c = new
        if stop and not moved:
            break
    d2 = (((pts[:, None, :] - c[None, :, :]) ** 2) * w).sum(axis=2)
    return c, d2.argmin(axis=1)


def test_nearest_uses_weights_and_lowest_cluster_on_ties(spark):
    pts = spark.createDataFrame([(1, 20.0, 0.0), (1, 5.0, 5.0)], "g int, age double, rating double")
    cs = spark.createDataFrame([(1, 0, 21.0, 0.0), (1, 1, 20.0, 1.5), (1, 2, 5.0, 6.0), (1, 3, 5.0, 4.0)],
                               "g int, cluster int, age double, rating double")
    got = sorted((r.age, r.cluster) for r in nearest(pts, cs, ["g"], ["age", "rating"], {"age": 3.0}).collect())
    assert got == [(5.0, 2), (20.0, 1)]


def test_empty_cluster_keeps_centre_and_integer_means_floor(spark):
    pts = spark.createDataFrame([(1, 10.0, 1.0), (1, 11.0, 1.0)], "g int, age double, rating double")
    cs = spark.createDataFrame([(1, 0, 10.0, 1.0), (1, 1, 90.0, 9.0)], "g int, cluster int, age double, rating double")
    got = sorted(tuple(r) for r in kmeans(pts, cs, ["g"], ["age", "rating"], floor_dims={"age"}, max_rounds=3).collect())
    assert got == [(1, 0, 10.0, 1.0), (1, 1, 90.0, 9.0)]


def test_audience_segments_match_numpy(spark):
    d = sf_dir("sf0.01")
    got = {(r.genre, r.cluster): r for r in films.audience_segments(spark, d).collect()}
    aff = films.genre_affinity(spark, d).toPandas()
    for g in range(19):
        sub = aff[aff.genre == g].copy()
        sub["h"] = [H(0, u) for u in sub.user_id]
        sub = sub.sort_values(["h", "user_id"])
        seeds, seen = [], set()
        for age, rating in zip(sub.age, sub.mean_rating):
            if (age, rating) not in seen:
                seen.add((age, rating))
                seeds.append((age, rating))
            if len(seeds) == 16:
                break
        c, a = lloyd(sub[["age", "mean_rating"]].values, seeds, [3.0, 1.0], [True, False], 50, True)
        for j in range(len(c)):
            members = sub[a == j]
            if len(members) == 0:
                assert (g, j) not in got
                continue
            r = got[(g, j)]
            assert r.age == int(c[j][0]) and abs(r.rating - c[j][1]) < 1e-9
            assert r.n_users == len(members)
            assert dict(r.ages) == members.age.value_counts().to_dict()


def test_palettes_match_numpy(spark):
    d = sf_dir("sf0.01")
    pixels = images.image_pixels(spark, d).toPandas()
    got = {(r.image_id, r.cluster): (r.x, r.y, r.r, r.g, r.b) for r in images.palette_extraction(spark, d).collect()}
    for image_id, px in pixels.groupby("image_id"):
        px = px.copy()
        px["h"] = [H(0, f"{image_id}:{x}:{y}") for x, y in zip(px.x, px.y)]
        seeds = px.sort_values(["h", "x", "y"])[["x", "y"]].values[:16]
        c, _ = lloyd(px[["x", "y"]].values, seeds, [1.0, 1.0], [True, True], 100, True)
        colour = {(x, y): (r, g, b) for x, y, r, g, b in px[["x", "y", "r", "g", "b"]].values}
        for j, (x, y) in enumerate(c):
            assert got[(image_id, j)] == (int(x), int(y), *colour[(int(x), int(y))])


def test_redrawn_pixels_have_the_nearest_colour_of_their_palette(spark):
    d = sf_dir("sf0.001")
    palettes = {}
    for r in images.palette_extraction(spark, d).orderBy("image_id", "cluster").collect():
        palettes.setdefault(r.image_id, []).append((r.r, r.g, r.b))
    before = {(r.image_id, r.x, r.y): np.array([r.r, r.g, r.b]) for r in images.image_pixels(spark, d).collect()}
    out = images.palette_compression(spark, d).collect()
    assert len(out) == len(before)
    for r in out[::7]:
        palette = np.array(palettes[r.image_id])
        nearest_one = ((palette - before[r.image_id, r.x, r.y]) ** 2).sum(1).argmin()
        assert (r.r, r.g, r.b) == tuple(palette[nearest_one])


def test_equal_points_count_as_often_as_they_occur(spark):
    pts = spark.createDataFrame([(1, 0.0, 3), (1, 4.0, 1), (2, 5.0, 1)], "g int, x double, n int")
    cs = spark.createDataFrame([(1, 0, 1.0), (2, 0, 0.0), (2, 1, 5.5)], "g int, cluster int, x double")
    got = sorted(tuple(r) for r in kmeans(pts, cs, ["g"], ["x"], count="n").collect())
    assert got == [(1, 0, 1.0), (2, 0, 0.0), (2, 1, 5.0)]
    assert kmeans(pts, cs.limit(0), ["g"], ["x"]).count() == 0


def test_pixels_match_sql(spark):
    d = sf_dir("sf0.001")
    from quarry.plans import check_sql
    from tests.conftest import assert_same_rows
    assert_same_rows(images.image_pixels(spark, d), duck(check_sql("image_pixels"), d))


def test_bad_image_length_fails(spark):
    from quarry.plans.images import decode_pixels
    df = spark.createDataFrame([(1, 2, 2, 3, b"\x00" * 11)], "image_id long, height int, width int, n_channels int, data binary")
    with pytest.raises(Exception):
        decode_pixels(df).collect()

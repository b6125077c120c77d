"""Photo jobs: decode stored images to pixels, extract per-image palettes, redraw with k colours.

Images are stored one row each (height x width x channels bytes, B G R[ A] per pixel).
Decoding is a generator inside the row: the pixel array is built from the image's
bytes, so the bytes are never copied into each pixel row. Palettes are found in the task
that reads the image, all rounds included, and no pixel is shuffled.
"""

from __future__ import annotations

import hashlib
import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

PALETTE_SIZE = 16
PALETTE_SEED = 0
MAX_ROUNDS = 100


def _byte_at(data, offset):
    """The unsigned byte of ``data`` at 0-based ``offset``."""
    return F.conv(F.hex(F.substring(data, offset + 1, 1)), 16, 10).cast("int")


def decode_pixels(images: DataFrame) -> DataFrame:
    """image_id, x, y, r, g, b: one row per pixel; a data length that does not match fails the job."""
    h, w, c, data = F.col("height"), F.col("width"), F.col("n_channels"), F.col("data")
    failure = F.raise_error(F.concat(F.lit("image "), F.col("image_id").cast("string"),
                                     F.lit(" has a data length that does not match its size")))
    # The pixel count depends on the length check, so the check can never be pruned away.
    n = F.when(F.length(data) != h * w * c, failure.cast("int")).otherwise(h * w)

    def pixel(p):
        return F.struct(
            (p % w).cast("int").alias("x"), F.floor(p / w).cast("int").alias("y"),
            _byte_at(data, p * c + 2).alias("r"), _byte_at(data, p * c + 1).alias("g"),
            _byte_at(data, p * c).alias("b"))

    pixels = F.when(n > 0, F.transform(F.sequence(F.lit(0), n - 1), pixel)).otherwise(
        F.array().cast("array<struct<x:int,y:int,r:int,g:int,b:int>>"))
    return images.select("image_id", F.inline(pixels)).select("image_id", "x", "y", "r", "g", "b")


def image_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored photo decoded to one row per pixel with red, green and blue values."""
    return decode_pixels(read_table(spark, data_dir, "images"))


def _colours(image: dict) -> np.ndarray:
    """height x width x (r, g, b) of one stored image."""
    shape = image["height"], image["width"], image["n_channels"]
    if len(image["data"]) != np.prod(shape):
        raise ValueError(f"image {image['image_id']} has a data length that does not match its size")
    return np.frombuffer(image["data"], dtype=np.uint8).reshape(shape)[..., 2::-1].astype(np.int64)


def _nearest(planes: list, centres: np.ndarray) -> np.ndarray:
    """The nearest centre for every element of the coordinate ``planes``, ties to the lower number; holds one distance per element."""
    best = own = None
    for cluster, centre in enumerate(centres.tolist()):
        apart = sum((plane - value) ** 2 for plane, value in zip(planes, centre))
        own = np.where(apart < best, cluster, own) if cluster else np.zeros_like(apart)
        best = np.minimum(apart, best) if cluster else apart
    return own


def palette_positions(image_id: int, height: int, width: int, k: int, seed: int, max_rounds: int) -> np.ndarray:
    """Final (x, y) centres of k-means on the pixel positions of one image."""
    order = ((hashlib.md5(f"{seed}:{image_id}:{x}:{y}".encode()).hexdigest()[:8], x, y) for x in range(width) for y in range(height))
    centres = np.array([(x, y) for _, x, y in heapq.nsmallest(k, order)], dtype=np.int64).reshape(-1, 2)
    y, x = np.indices((height, width))
    for _ in range(max_rounds if len(centres) else 0):
        own = _nearest([x, y], centres).ravel()
        held = np.bincount(own, minlength=len(centres))
        sums = np.column_stack([np.bincount(own, plane.ravel(), len(centres)) for plane in (x, y)]).astype(np.int64)
        moved = np.where(held[:, None] > 0, sums // np.maximum(held, 1)[:, None], centres)
        if (moved == centres).all():
            break
        centres = moved
    return centres


def _each_image(images: DataFrame, function, schema: str) -> DataFrame:
    """``function(image, colours)`` gives the columns after image_id; an image is one row, so its task needs no other."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches):
        for batch in batches:
            for n in range(batch.num_rows):
                image = batch.slice(n, 1).to_pylist()[0]
                columns = function(image, _colours(image))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(columns[0]), image["image_id"])), *(pa.array(c.astype(np.int32)) for c in columns)], names)

    return images.select("image_id", "height", "width", "n_channels", "data").mapInArrow(run, schema)


def extract_palettes(images: DataFrame, k: int = PALETTE_SIZE, seed: int = PALETTE_SEED, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """image_id, cluster, x, y, r, g, b: k-means on pixel positions, colour read at each final centre."""
    def palette(image: dict, colours: np.ndarray) -> list[np.ndarray]:
        x, y = palette_positions(image["image_id"], image["height"], image["width"], k, seed, max_rounds).T
        return [np.arange(len(x)), x, y, *colours[y, x].T]

    return _each_image(images, palette, "image_id long, cluster int, x int, y int, r int, g int, b int")


def palette_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """A palette of 16 colours per photo from clustering pixel positions."""
    return extract_palettes(read_table(spark, data_dir, "images"))


def redraw(images: DataFrame, k: int = PALETTE_SIZE, seed: int = PALETTE_SEED, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """image_id, x, y, r, g, b: each pixel in the nearest colour (RGB distance) of its image's palette; ties to the lower cluster."""
    def drawn(image: dict, colours: np.ndarray) -> list[np.ndarray]:
        x, y = palette_positions(image["image_id"], image["height"], image["width"], k, seed, max_rounds).T
        palette = colours[y, x]
        rows, columns = np.indices(colours.shape[:2])
        own = _nearest(list(np.moveaxis(colours, 2, 0)), palette).ravel() if len(palette) else np.zeros(0, np.int64)
        return [columns.ravel(), rows.ravel(), *palette[own].T]

    return _each_image(images, drawn, "image_id long, x int, y int, r int, g int, b int")


def palette_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every photo redrawn with at most 16 colours from its own palette."""
    return redraw(read_table(spark, data_dir, "images"))

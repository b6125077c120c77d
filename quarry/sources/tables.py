"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema keeps types stable across files and lets the Parquet
scan prune columns and push filters down; nothing is inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GENRE_COUNT = 19
GENRE_FLAGS = [f"genre_{g:02d}" for g in range(GENRE_COUNT)]

ACCESS_CODES = ["resource", "mgr_id", "role_rollup_1", "role_rollup_2", "role_deptname",
                "role_title", "role_family_desc", "role_family", "role_code"]
# The eight codes used as model features; role_code is left out because role_title determines it.
ACCESS_FEATURES = ACCESS_CODES[:8]

CENSUS_FEATURES = ["age", "workclass", "fnlwgt", "education", "education_num", "marital_status",
                   "occupation", "relationship", "race", "sex", "capital_gain", "capital_loss",
                   "hours_per_week", "native_country"]
CENSUS_TEXT = ["workclass", "education", "marital_status", "occupation", "relationship", "race",
               "sex", "native_country"]
CENSUS_NUMERIC = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


L, I, S, D, TS, B = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(), T.TimestampType(), T.BinaryType()

SCHEMAS: dict[str, T.StructType] = {
    "genres": _s(("name", S), ("genre", I)),
    "movies": _s(("item_id", L), ("title", S), ("release_date", S), ("video_release_date", S), ("url", S),
                 *[(f, I) for f in GENRE_FLAGS]),
    "viewers": _s(("user_id", L), ("age", I), ("gender", S), ("occupation", S), ("zip", S)),
    "ratings": _s(("user_id", L), ("item_id", L), ("rating", I), ("ts", TS), ("seq", L)),
    "new_ratings": _s(("entry_id", L), ("user_id", L), ("item_id", L), ("rating_text", S), ("entered_at", TS)),
    "book_lines": _s(("line_id", L), ("book_id", L), ("line_no", I), ("line", S)),
    "census": _s(("record_id", L), ("file", S), ("line_no", I), ("age", I), ("workclass", S), ("fnlwgt", I),
                 ("education", S), ("education_num", I), ("marital_status", S), ("occupation", S),
                 ("relationship", S), ("race", S), ("sex", S), ("capital_gain", I), ("capital_loss", I),
                 ("hours_per_week", I), ("native_country", S), ("salary", S)),
    "spectra": _s(("spectrum_id", L), ("set", S), ("position", I), ("line", S)),
    "spectrum_labels": _s(("label_id", L), ("set", S), ("position", I), ("label", I)),
    "access_log": _s(("request_id", L), ("action", I), *[(c, L) for c in ACCESS_CODES]),
    "model_scores": _s(("model", S), ("request_id", L), ("score", D)),
    "images": _s(("image_id", L), ("origin", S), ("height", I), ("width", I), ("n_channels", I), ("mode", I),
                 ("data", B)),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))

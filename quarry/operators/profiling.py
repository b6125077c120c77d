"""Column profiles: value counts, equal-width histograms, 2-D bin counts and correlations.

Each profile is one scan with a map-side partial aggregate. Statistics that bin edges
depend on (minimum and maximum per column) come from one global aggregate whose result
is a single row, so only that row reaches the driver.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _long(df: DataFrame, cols: list[str], value_type: str) -> DataFrame:
    """column, value: one row per input row and column (an unpivot, no shuffle)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast(value_type).alias("value")) for c in cols])
    return df.select(F.inline(pairs))


def value_counts(df: DataFrame, cols: list[str], value_type: str = "string") -> DataFrame:
    """column, value, n: how often each value of each column occurs."""
    return _long(df, cols, value_type).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def column_ranges(df: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """{column: (min, max)} in one aggregate pass."""
    aggs = []
    for c in cols:
        aggs += [F.min(F.col(c).cast("double")).alias(f"lo_{c}"), F.max(F.col(c).cast("double")).alias(f"hi_{c}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in cols}


def bin_of(value: Column, lo: float, hi: float, bins: int) -> Column:
    """Bin 1..bins with edges lo + (b - 1) * w, lo <= v < edge; the maximum goes to the last bin.

    The first guess floor((v - lo) / w) + 1 is corrected against the edges themselves so
    a value sitting on an edge lands exactly where the edge comparison puts it.
    """
    if lo is None or hi is None or hi == lo:
        return F.lit(1)
    w = (hi - lo) / bins
    v = value.cast("double")
    guess = F.least(F.greatest(F.floor((v - F.lit(lo)) / F.lit(w)).cast("int") + 1, F.lit(1)), F.lit(bins))
    edge_lo = F.lit(lo) + (guess - 1).cast("double") * F.lit(w)
    edge_hi = F.lit(lo) + guess.cast("double") * F.lit(w)
    fixed = F.when(v < edge_lo, guess - 1).when((v >= edge_hi) & (guess < bins), guess + 1).otherwise(guess)
    return F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)).cast("int")


def histograms(df: DataFrame, cols: list[str], bins: int = 10) -> DataFrame:
    """column, bin, lo, hi, n: equal-width bins per column, empty bins included."""
    spark = df.sparkSession
    ranges = column_ranges(df, cols)
    binned = F.array(*[F.struct(F.lit(c).alias("column"), bin_of(F.col(c), *ranges[c], bins).alias("bin"))
                       for c in cols])
    counts = df.select(F.inline(binned)).groupBy("column", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = []
    for c in cols:
        lo, hi = ranges[c]
        w = 0.0 if lo is None else (hi - lo) / bins
        for b in range(1, bins + 1):
            grid.append((c, b, None if lo is None else lo + (b - 1) * w, None if lo is None else lo + b * w))
    edges = spark.createDataFrame(grid, "column string, bin int, lo double, hi double")
    return edges.join(counts, ["column", "bin"], "left").select(
        "column", "bin", "lo", "hi", F.coalesce("n", F.lit(0)).alias("n"))


def pair_density(df: DataFrame, cols: list[str], bins: int = 10) -> DataFrame:
    """col_a, col_b, bin_a, bin_b, n: non-empty 2-D bins for every column pair (col_a before col_b)."""
    ranges = column_ranges(df, cols)
    b = {c: bin_of(F.col(c), *ranges[c], bins) for c in cols}
    cells = F.array(*[F.struct(F.lit(x).alias("col_a"), F.lit(y).alias("col_b"), b[x].alias("bin_a"), b[y].alias("bin_b"))
                      for x, y in combinations(cols, 2)])
    return df.select(F.inline(cells)).groupBy("col_a", "col_b", "bin_a", "bin_b").agg(F.count(F.lit(1)).alias("n"))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """col_a, col_b, r for every ordered pair, diagonal included; null when a column is constant."""
    spark = df.sparkSession
    aggs = [F.stddev_pop(F.col(c).cast("double")).alias(f"sd_{c}") for c in cols]
    pairs = list(combinations(cols, 2))
    aggs += [F.corr(F.col(x).cast("double"), F.col(y).cast("double")).alias(f"r_{i}") for i, (x, y) in enumerate(pairs)]
    row = df.agg(*aggs).first()
    varies = {c: row[f"sd_{c}"] is not None and row[f"sd_{c}"] > 0 for c in cols}
    r = {}
    for i, (x, y) in enumerate(pairs):
        value = row[f"r_{i}"] if varies[x] and varies[y] else None
        r[(x, y)] = r[(y, x)] = value
    for c in cols:
        r[(c, c)] = 1.0 if varies[c] else None
    return spark.createDataFrame([(x, y, r[(x, y)]) for x in cols for y in cols], "col_a string, col_b string, r double")


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """class, n, share for classes 0 and 1; anything but 1 counts as 0."""
    spark = df.sparkSession
    counts = df.select(F.when(F.col(label) == 1, 1).otherwise(0).alias("class")).groupBy("class") \
        .agg(F.count(F.lit(1)).alias("n"))
    grid = spark.createDataFrame([(0,), (1,)], "class int")
    full = grid.join(counts, "class", "left").select("class", F.coalesce("n", F.lit(0)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())  # two rows
    return full.select("class", "n", F.when(total == 0, F.lit(0.0)).otherwise(F.col("n") / total).alias("share"))


def quantiles(df: DataFrame, cols: list[str], probs: list[float], accuracy: int = 10000) -> DataFrame:
    """column, q, value: approximate quantiles (values that occur), rank error at most n / accuracy."""
    spark = df.sparkSession
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(c) for c in cols]).first()
    return spark.createDataFrame([(c, q, float(v)) for c in cols for q, v in zip(probs, row[c] or [])],
                                 "column string, q double, value double")

"""Items that the same people rate alike: a sparse item-by-item product, in blocks of items.

Items are dealt to blocks, and one task holds the sums of one pair of blocks. A rating is sent to a
pair only if its person also rated an item of the other block, so what is sent follows the ratings
and how many blocks a person knows, not the size of the catalogue. Ratings travel packed, those of
many people at a time. No task holds all ratings of an item or all pairs of a person, and only each
item's best partners leave a task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ordering import row_index

#: Most items per block; a task holds two tables of this size squared. Small catalogues make as many blocks as keep a few tasks busy.
BLOCK_ITEMS = 4096
LEAST_BLOCKS = 5
#: Tasks that the pairs of blocks are dealt to, at most about so many. Neighbouring pairs share one, so that it can drop more partners early.
MOST_TASKS = 500
#: Ratings that are packed together, and pairs of ratings that are multiplied at a time.
RATINGS_AT_ONCE = 500_000
PAIRS_AT_ONCE = 2_000_000
#: Somebody with this many pairs in two blocks is added as a whole.
MANY_PAIRS = 10_000
#: Similarities that agree to this many decimals are equal in rank.
DIGITS = 9

FOUND = "item_id long, other long, n_common long, similarity double"
#: What a pair of blocks is sent: first each item's id and sum of squares, then ratings. The first ``ahead`` entries are of the low block.
PACKED = "low int, high int, is_rating boolean, ahead int, column binary, key binary, value binary"


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest one needs."""
    return numbers.astype(np.result_type(np.int8, *map(np.min_scalar_type, (int(numbers.min()), -int(numbers.max()) - 1)))).tobytes()


def _unpacked(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, f"i{len(data) // count}").astype(np.int64)


def _sent(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"low": pa.int32(), "high": pa.int32(), "is_rating": pa.bool_(), "ahead": pa.int32(), "column": pa.binary(), "key": pa.binary(), "value": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds.values())], list(kinds))


class BlockPair:
    """Sums over the people who rated an item of one block and an item of another, or two items of one block."""

    def __init__(self, low: int, high: int, size: int):
        self.low, self.high, self.size = low, high, size
        self.products, self.common = np.zeros((size, size), np.int64), np.zeros((size, size), np.int32)
        self.squares, self.ids = np.ones((2, size)), np.zeros((2, size), np.int64)

    def add(self, is_rating: bool, ahead: int, column: bytes, key: bytes, value: bytes) -> None:
        """One packed row: facts on items, or all ratings that some people gave items of the two blocks."""
        count = len(column) // 2
        column, key, value = np.frombuffer(column, np.uint16).astype(np.int64), _unpacked(key, count), _unpacked(value, count)
        sides = [slice(0, ahead), slice(0 if self.low == self.high else ahead, count)]
        if is_rating:
            self._multiply(*((np.cumsum(key[s]), column[s], value[s]) for s in sides))
            return
        for side, part in enumerate(sides):
            self.ids[side, column[part]], self.squares[side, column[part]] = key[part], value[part]

    def _multiply(self, left: tuple, right: tuple) -> None:
        """Both sides are (person, column, rating), ordered by person, and hold the same people."""
        starts = [np.flatnonzero(np.diff(side[0], prepend=-1)) for side in (left, right)]
        sizes = [np.diff(s, append=len(side[0])) for s, side in zip(starts, (left, right))]
        many = sizes[0] * sizes[1] >= MANY_PAIRS
        for a, n, b, m in zip(starts[0][many], sizes[0][many], starts[1][many], sizes[1][many]):
            cells = np.ix_(left[1][a:a + n], right[1][b:b + m])
            self.products[cells] += np.outer(left[2][a:a + n], right[2][b:b + m])
            self.common[cells] += 1
        partners, first = np.repeat(np.where(many, 0, sizes[1]), sizes[0]), np.repeat(starts[1], sizes[0])
        ends, done, products, common = np.cumsum(partners), 0, self.products.reshape(-1), self.common.reshape(-1)
        while done < len(partners):
            upto = max(int(np.searchsorted(ends, (ends[done - 1] if done else 0) + PAIRS_AT_ONCE, "right")), done + 1)
            part = partners[done:upto]
            one = np.repeat(np.arange(done, upto), part)
            two = np.repeat(first[done:upto] - np.cumsum(part) + part, part) + np.arange(part.sum())
            cells = left[1][one] * self.size + right[1][two]
            np.add.at(products, cells, left[2][one] * right[2][two])
            np.add.at(common, cells, np.ones(len(cells), np.int32))
            done = upto

    def best(self, n: int):
        """The ``n`` most similar partners of every item that this pair of blocks knows."""
        if self.low == self.high:
            np.fill_diagonal(self.common, 0)
        for own, other, products, common in [(0, 1, self.products, self.common), (1, 0, self.products.T, self.common.T)][:1 + (self.low != self.high)]:
            for start in range(0, self.size, 256):
                yield self._best_rows(n, own, other, start, products[start:start + 256], np.ascontiguousarray(common[start:start + 256]))

    def _best_rows(self, n: int, own: int, other: int, start: int, products: np.ndarray, common: np.ndarray) -> pa.RecordBatch:
        row, met = np.nonzero(common)
        likeness = products[row, met] / np.sqrt(self.squares[own, start + row] * self.squares[other, met])
        rounded = np.round(likeness, DIGITS)
        if len(row) > n * len(common):
            # Only partners that are at least as similar as the n-th best need to be put in order.
            table = np.full(common.shape, -np.inf)
            table[row, met] = rounded
            least = np.partition(table, -min(n, self.size), axis=1)[:, -min(n, self.size)]
            row, met, likeness, rounded = (a[rounded >= least[row]] for a in (row, met, likeness, rounded))
        order = np.lexsort((self.ids[other, met], -common[row, met], -rounded, row))
        row, met, likeness = row[order], met[order], likeness[order]
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        kept = np.arange(len(row)) - np.repeat(starts, np.diff(starts, append=len(row))) < n
        row, met, likeness = row[kept], met[kept], likeness[kept]
        return pa.RecordBatch.from_arrays([pa.array(self.ids[own, start + row]), pa.array(self.ids[other, met]), pa.array(common[row, met].astype(np.int64)), pa.array(likeness)],
                                          ["item_id", "other", "n_common", "similarity"])


def _whole_people(batches):
    """Arrow tables of about ``RATINGS_AT_ONCE`` ratings in which no person is cut in two."""
    waiting, rows = [], 0
    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows < RATINGS_AT_ONCE:
            continue
        table = pa.Table.from_batches(waiting).combine_chunks()
        user = table.column("user_id").to_numpy()
        cut = int(np.searchsorted(user, user[-1]))
        if cut:
            yield table.slice(0, cut)
        waiting, rows = table.slice(cut).to_batches(), len(table) - cut
    if rows:
        yield pa.Table.from_batches(waiting)


def _packed_facts(size: int, blocks: int):
    """Each item's id and sum of squares for all pairs that its block is in."""
    def run(batches):
        for batch in batches:
            item, squares, place = (batch.column(c).to_numpy() for c in ("item_id", "squares", "place"))
            for block in np.unique(place // size):
                own = place // size == block
                facts = (place[own] % size).astype(np.uint16).tobytes(), _packed(item[own]), _packed(squares[own])
                yield _sent([(min(block, o), max(block, o), False, int(own.sum()) if block <= o else 0, *facts) for o in range(blocks)])

    return run


def _packed_ratings(size: int, blocks: int):
    """The ratings of people who rated items of both blocks, for every pair of blocks."""
    def run(batches):
        for table in _whole_people(batches):
            user, place, rating = (table.column(c).to_numpy() for c in ("user_id", "place", "rating"))
            person, block, column = np.cumsum(np.diff(user, prepend=user[0]) != 0), place // size, (place % size).astype(np.uint16)
            knows = np.zeros((blocks, person[-1] + 1), bool)
            knows[block, person] = True
            own = [np.flatnonzero(block == b) for b in range(blocks)]
            for low in range(blocks):
                rows = []
                for high in range(low, blocks):
                    sides = [own[low][knows[high, person[own[low]]]], own[high][knows[low, person[own[high]]]]][:1 + (low != high)]
                    if not len(sides[0]):
                        continue
                    at, steps = np.concatenate(sides), np.concatenate([np.diff(person[s], prepend=0) for s in sides])
                    rows.append((low, high, True, len(sides[0]), column[at].tobytes(), _packed(steps), _packed(rating[at])))
                if rows:
                    yield _sent(rows)

    return run


def _most_similar(n: int, size: int):
    def run(batches):
        current = None
        for batch in batches:
            for low, high, *packed in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or (current.low, current.high) != (low, high):
                    if current:
                        yield from current.best(n)
                    current = BlockPair(low, high, size)
                current.add(*packed)
        if current:
            yield from current.best(n)

    return run


def similar_items(ratings: DataFrame, n: int = 10) -> DataFrame:
    """item_id, rank, similar_item_id, n_common, similarity: the ``n`` items whose ratings are most like an item's.

    ``ratings`` holds user_id, item_id and a whole rating, each pair once. Similarity is the cosine of two items' ratings, a
    missing one counting as 0. Items rank by it, rounded to 9 decimals, then by the number of people who rated both, then by id.
    """
    ratings = ratings.select("user_id", "item_id", F.col("rating").cast("long").alias("rating"))
    facts = ratings.groupBy("item_id").agg(F.sum(F.col("rating") * F.col("rating")).alias("squares"))
    items, total = row_index(facts, ["item_id"], start=0, name="place", with_total=True)
    size = min(BLOCK_ITEMS, max(-(-total // LEAST_BLOCKS), 1))
    blocks = max(-(-total // size), 1)
    people = ratings.join(items.select("item_id", "place"), "item_id").select("user_id", "place", "rating") \
        .repartition("user_id").sortWithinPartitions("user_id", "place")
    sent = items.mapInArrow(_packed_facts(size, blocks), PACKED).unionByName(people.mapInArrow(_packed_ratings(size, blocks), PACKED))
    side = math.ceil(math.sqrt(blocks * (blocks + 1) / 2 / MOST_TASKS))
    dealt = sent.repartition(min(blocks * (blocks + 1) // 2, MOST_TASKS), F.floor(F.col("low") / side), F.floor(F.col("high") / side)) \
        .sortWithinPartitions("low", "high", "is_rating")
    order = Window.partitionBy("item_id").orderBy(F.round("similarity", DIGITS).desc(), F.desc("n_common"), "other")
    best = dealt.mapInArrow(_most_similar(n, size), FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return best.select("item_id", F.col("rank").cast("int").alias("rank"), F.col("other").alias("similar_item_id"), "n_common", "similarity")

"""Pack tokenized documents into as few fixed-length sequences as possible.

Only the number of pieces of each length matters for a good packing, and there are at most as
many lengths as a sequence has tokens. The plan is therefore made once from that histogram, by
bin completion: take the longest piece left, search the ways to fill the rest of its sequence,
and repeat the best filling as often as the counts allow. Every step uses up some length, so
the plan stays small however many documents there are. The last sequences are then planned anew
by branching over all undominated fillings, as a poorer one now can save a sequence later. Pieces
are numbered within their length, and the number tells each one its sequence and place.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.byte_bpe import encoded_batches
from quarry.llm.tables import map_texts, read_table, saved
from quarry.operators.ordering import group_positions

CAPACITY = 1024
END_OF_TEXT = 2
#: Fillings tried for one piece before the best so far is taken.
MAX_STEPS = 20_000
#: Sequences at the end of the plan that are searched together, and steps of that search before the best so far is taken.
LAST_SEQUENCES = 24
LAST_STEPS = 200_000


def fill(room: int, counts: dict[int, int]) -> list[int]:
    """Lengths from ``counts`` that fill ``room`` best, longest first.

    Depth-first over fillings in falling order of length, so that each one precedes those it
    dominates (the same with a piece replaced by shorter ones). The first descent is the
    best-fit solution; branches whose pieces cannot reach less waste than the best are cut.
    """
    lengths = sorted((s for s, n in counts.items() if n and s <= room), reverse=True)
    left = [0] * (len(lengths) + 1)
    for i in range(len(lengths) - 1, -1, -1):
        left[i] = left[i + 1] + lengths[i] * counts[lengths[i]]
    best, waste, steps = [], room, 0
    stack = [(0, room, ())]
    while stack and waste and steps < MAX_STEPS:
        i, free, chosen = stack.pop()
        steps += 1
        if free < waste:
            best, waste = list(chosen), free
        while i < len(lengths) and lengths[i] > free:
            i += 1
        if i == len(lengths) or free - left[i] >= waste:
            continue
        stack.append((i + 1, free, chosen))
        if chosen.count(lengths[i]) < counts[lengths[i]]:
            stack.append((i, free - lengths[i], (*chosen, lengths[i])))
    return best


def undominated(room: int, counts: dict[int, int], steps: Iterator[int]) -> Iterator[tuple[int, ...]]:
    """Every filling of ``room`` in which no piece, and no free space, could give way to a longer piece left out.

    Ends early when ``steps``, which several searches may share, are used up.
    """
    lengths = sorted((s for s, n in counts.items() if n and s <= room), reverse=True)
    stack = [(0, room, ())]
    while stack and next(steps, None) is not None:
        i, free, chosen = stack.pop()
        while i < len(lengths) and lengths[i] > free:
            i += 1
        if i < len(lengths):
            stack.append((i + 1, free, chosen))
            if chosen.count(lengths[i]) < counts[lengths[i]]:
                stack.append((i, free - lengths[i], (*chosen, lengths[i])))
        elif not any(t < s <= t + free for s in lengths if chosen.count(s) < counts[s] for t in (0, *chosen)):
            yield chosen


def fewest_sequences(pieces: Counter, capacity: int, known: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Fillings for all ``pieces``, fewer than the ``known`` ones if the search finds such.

    Depth-first: the longest piece left is packed with each undominated filling. A branch ends
    when its waste leaves no room for a solution with fewer sequences than the best so far.
    """
    def branches(left: Counter) -> Iterator[tuple[int, ...]]:
        longest = max(left)
        return ((longest, *f) for f in undominated(capacity - longest, left - Counter([longest]), steps))

    total = sum(s * n for s, n in pieces.items())
    best, seen, steps = known, set(), iter(range(LAST_STEPS))
    stack = [(branches(pieces), pieces, 0, [])] if pieces else []
    while stack and (len(best) - 1) * capacity >= total:
        fillings, counts, waste, before = stack[-1]
        filling = next(fillings, None)
        if filling is None:
            stack.pop()
            continue
        left, packed, waste = counts - Counter(filling), [*before, filling], waste + capacity - sum(filling)
        if not left:
            best = min(best, packed, key=len)
            continue
        state = (len(packed), frozenset(left.items()))
        if state not in seen and waste <= (len(best) - 1) * capacity - total:
            seen.add(state)
            stack.append((branches(left), left, waste, packed))
    return best


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """(length, first, last, sequence, offset): pieces numbered first..last of a length go to consecutive sequences."""
    counts, fillings = dict(counts), []
    while left := [s for s, n in counts.items() if n]:
        longest = max(left)
        rest = counts | {longest: counts[longest] - 1}
        filling = (longest, *fill(capacity - longest, rest))
        times = min(counts[s] // filling.count(s) for s in filling)
        fillings.append((filling, times))
        for s in filling:
            counts[s] -= times
    last = []
    while fillings and len(last) < LAST_SEQUENCES:
        filling, times = fillings.pop()
        taken = min(times, LAST_SEQUENCES - len(last))
        last += [filling] * taken
        if taken < times:
            fillings.append((filling, times - taken))
    fillings += [(f, 1) for f in fewest_sequences(Counter(s for f in last for s in f), capacity, last)]
    plan, used, sequence = [], Counter(), 0
    for filling, times in fillings:
        offset = 0
        for s in filling:
            plan.append((s, used[s], used[s] + times - 1, sequence, offset))
            used[s] += times
            offset += s
        sequence += times
    return plan


def token_pieces(docs: DataFrame, serialized: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = CAPACITY, end: int = END_OF_TEXT, kind: str = "<u4") -> DataFrame:
    """(id, piece, start, length, ids): token ids of each text and an end mark, cut at ``capacity``.

    Only longer texts are cut; their first piece takes what does not fill a whole one. ``kind`` is the NumPy type of the stored ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(serialized)

    def cut(batches):
        mark, size = end.to_bytes(4, "little"), np.dtype(kind).itemsize
        for ids, found in encoded_batches(batches, shared.value):
            rows = []
            for i, tokens in zip(ids.to_pylist(), found):
                tokens = np.frombuffer(tokens + mark, dtype="<u4").astype(kind).tobytes() if size != 4 else tokens + mark
                total = len(tokens) // size
                starts = [0, *range(total % capacity or capacity, total, capacity)] if total > capacity else [0]
                rows += [(i, n, a, b - a, tokens[size * a:size * b]) for n, (a, b) in enumerate(zip(starts, [*starts[1:], total]))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))], [id_col, "piece", "start", "length", "ids"])

    texts = docs.select(docs[id_col].cast("long").alias(id_col), docs[text_col].cast("string"))
    return map_texts(texts, cut, f"`{id_col}` long, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, order: list[str | Column], capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; sequences are filled from 0 without gaps.

    Needs a ``length`` column of 1 to ``capacity``; ``order`` tells pieces apart. Null and
    repeated ids are pieces like any other; no pieces give no sequences. Only lengths and order
    are sorted; all other columns join their places by a row number.
    """
    columns = pieces.columns
    pieces = saved(pieces.withColumn("__row", F.monotonically_increasing_id()), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = pieces.sparkSession.createDataFrame(plan_sequences(counts, capacity) or [(0, 0, 0, 0, 0)],
                                               "length long, first long, last long, base long, offset long")
    keys = [(F.col(c) if isinstance(c, str) else c).alias(f"__key{n}") for n, c in enumerate(order)]
    numbered = group_positions(pieces.select("__row", "length", *keys), ["length"], [f"__key{n}" for n in range(len(keys))], name="__at", start=0)
    places = (numbered.join(F.broadcast(plan), "length").where("__at between first and last")
              .select("__row", F.expr("base + __at - first").alias("sequence_id"), "offset"))
    return pieces.join(places, "__row").select(*columns, "sequence_id", "offset")


def _tokenizer(folder: str | None) -> str:
    return Path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()


def _widened(pieces: DataFrame) -> DataFrame:
    """``pieces`` with four bytes for each of the two-byte integers in ``ids``."""
    at = pieces.columns.index("ids")

    def run(batches):
        for batch in batches:
            ids = [np.frombuffer(i, dtype="<u2").astype("<u4").tobytes() for i in batch.column(at).to_pylist()]
            yield batch.set_column(at, "ids", pa.array(ids, pa.binary()))

    return map_texts(pieces, run, pieces.schema)


def packed_texts(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Every piece of every text with its token ids (little-endian, four bytes each) and its place in a sequence.

    The pieces of one ``sequence_id``, joined in the order of ``offset``, are a training sequence.
    The vocabulary has fewer than 2^16 tokens, so ids take two bytes while they are stored and shuffled.
    The encoding task itself shortens them: a second Python step would double the Python workers of an executor.
    """
    pieces = token_pieces(docs, _tokenizer(folder), kind="<u2")
    return _widened(pack(pieces, ["doc_id", "piece", F.crc32("ids")]))


def document_sequences(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Where every piece of every document goes in sequences of at most 1024 tokens, with a checksum of its token ids."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"), _tokenizer(folder))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), ["doc_id", "piece", "ids_crc32"])

"""Exact deduplication of texts by composable polynomial fingerprints.

A text's fingerprint is its UTF-8 bytes, white space left out, read as a polynomial modulo
three 31-bit primes. Fingerprints of consecutive chunks combine: the hash of ``A + B`` is
``hash(A) * base^len(B) + hash(B)``. Each chunk is therefore hashed by itself, shifted by the
length that follows it, and the terms of a text are summed by Spark in any order.

Texts with equal fingerprints and lengths are then compared chunk by chunk: a group is equal
when every chunk position has one smallest and largest content. That comparison aggregates
before the shuffle, so a group holding a third of all rows sends one row per position and
task. Groups that fail it (colliding fingerprints) are split by SHA-256.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import map_texts, read_table, rows_with_ids, saved

PRIMES = (2147483647, 2147483629, 2147483587)
BASE = 1_000_003
CHUNK_BYTES = 1 << 16
WHITE_SPACE = b"\t\n\x0b\x0c\r "


def normalized(text: str | None) -> bytes:
    """The text in UTF-8 without white space; null counts as empty."""
    return (text or "").encode("utf-8", "surrogatepass").translate(None, WHITE_SPACE)


def power_table(prime: int) -> np.ndarray:
    """Powers of the base modulo ``prime``, highest first, for one full chunk."""
    table = np.ones(1, dtype=np.uint64)
    while len(table) < CHUNK_BYTES:
        table = np.concatenate((table, table * np.uint64(pow(BASE, len(table), prime)) % np.uint64(prime)))
    return table[::-1].copy()


def chunk_term(chunk: bytes, following: int, prime: int, powers: np.ndarray) -> int:
    """What a chunk adds to the fingerprint of a text that goes on for ``following`` bytes after it."""
    values = np.frombuffer(chunk, dtype=np.uint8) + np.uint64(1)
    return int((values * powers[CHUNK_BYTES - len(chunk):]).sum()) % prime * pow(BASE, following, prime) % prime


def _fingerprints(texts: DataFrame, primes: tuple[int, ...]) -> DataFrame:
    """(id, chars, sha, bytes, h0, h1, ...) per row of ``texts``, summed from the terms of its chunks."""
    hashes = [f"h{k}" for k in range(len(primes))]

    def terms(batches):
        from pyspark import TaskContext

        task, row = TaskContext.get().partitionId() << 33, 0
        powers = [power_table(p) for p in primes]
        for batch in batches:
            out = []
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                data, row = normalized(text), row + 1
                digest = hashlib.sha256(data).hexdigest()
                for at in range(0, len(data) or 1, CHUNK_BYTES):
                    chunk = data[at:at + CHUNK_BYTES]
                    after = len(data) - at - len(chunk)
                    out.append((task + row, i, len(text or ""), digest, len(chunk),
                                *[chunk_term(chunk, after, p, t) for p, t in zip(primes, powers)]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) if k != 1 else pa.array(c, pa.int64()) for k, c in enumerate(zip(*out))],
                                                 ["row", "id", "chars", "sha", "bytes", *hashes])

    schema = "row long, id long, chars long, sha string, bytes long, " + ", ".join(f"{h} long" for h in hashes)
    return (map_texts(texts, terms, schema).groupBy("row")
            .agg(*[F.first(c).alias(c) for c in ("id", "chars", "sha")], F.sum("bytes").alias("bytes"),
                 *[(F.sum(h) % p).alias(h) for h, p in zip(hashes, primes)]).drop("row"))


def _contents(texts: DataFrame) -> DataFrame:
    """(id, position, content): the chunks themselves."""
    def cut(batches):
        for batch in batches:
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = normalized(text.as_py())
                chunks = [data[at:at + CHUNK_BYTES] for at in range(0, len(data), CHUNK_BYTES)]
                if chunks:
                    yield pa.RecordBatch.from_pydict({"id": [i] * len(chunks), "position": range(len(chunks)), "content": chunks})

    return map_texts(texts, cut, "id long, position long, content binary")


def equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                primes: tuple[int, ...] = PRIMES) -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256), one row per document.

    Texts are equal when identical after removing white space; null counts as empty. Of equal
    texts the one with most characters stays, the smallest id on a tie. A row with a null id
    stays, forms a group of one and gets a null ``keep_id``. Other columns are ignored.
    """
    texts = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("string").alias("text"))
    key = ["bytes", *[f"h{k}" for k in range(len(primes))]]
    prints = saved(_fingerprints(texts, primes), "fingerprints")
    known = prints.where("id is not null")
    shared = known.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    suspects = saved(known.join(shared, key).select("id", *key).distinct(), "suspects")
    differing = (_contents(rows_with_ids(texts, "id", suspects)).join(suspects, "id").groupBy(*key, "position")
                 .agg(F.min("content").alias("low"), F.max("content").alias("high"))
                 .where("low <> high").select(*key).distinct().withColumn("differ", F.lit(True)))
    classes = saved(known.join(differing, key, "left")
                    .withColumn("part", F.when(F.col("differ"), F.col("sha")).otherwise("")).drop("differ"), "classes")
    key = [*key, "part"]
    groups = (classes.groupBy(*key)
              .agg(F.max(F.struct("chars", (-F.col("id")).alias("id"))).alias("best"), F.count("*").alias("group_size"))
              .select(*key, (-F.col("best.id")).alias("keep_id"), "group_size"))
    found = classes.join(groups, key).select("id", "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"), "sha")
    unnamed = prints.where("id is null").select("id", F.lit(None).cast("long"), F.lit(1).cast("long"), F.lit(True), "sha")
    return found.union(unnamed).withColumnsRenamed({"id": id_col, "sha": "text_sha256"})


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another's text but for white space, and which one of each group stays."""
    return equal_texts(read_table(spark, data_dir, "documents"))

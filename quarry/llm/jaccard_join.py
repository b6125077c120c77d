"""Exact set-similarity join of texts on word n-grams, with adaptive multi-match prefixes.

Two texts are linked when the Jaccard similarity of their sets of word n-grams reaches a
threshold. If all sets are sorted in one common order, rare n-grams first, then two similar
sets share at least ``l`` n-grams among their first ``n - ceil(t * n) + l`` ones. Each text
picks its own ``l``: a longer prefix costs more postings, but asks for more shared n-grams
before a pair is verified. The choice weighs the estimated lengths of its posting lists,
so texts made of widespread passages take long prefixes and ordinary texts short ones.

N-grams are held as 64-bit hashes. Their common order comes from counts of all n-grams of
the corpus in a fixed number of hash buckets; collisions there only affect speed.

Texts with equal sets form one class with one representative. Among representatives, each
shared n-gram first links its texts to one leader, the text with the fewest rarer n-grams, which
is the least changed of a group of copies; whatever that leaves apart is then compared across
components only. Where many texts share an n-gram, only pairs that their parities allow are passed
on. No two similar texts end up apart.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.tables import map_texts, read_table, rows_with_ids, rows_without_ids, saved
from quarry.llm.wordhash import mix, shingle_sets

COUNT_BITS = 18
MAX_MATCHES = 4
PARITY_BITS = 2048
#: Cost of verifying a candidate, in units of reading one posting.
VERIFY_COST = 8
#: Texts that share an n-gram bring their parities along if they are more than this.
CROWD = 16


class SimilarTexts(NamedTuple):
    """``members``: id, n_shingles, representative (null for texts without words), one row per input row.
    ``links``: (a, b) pairs of representatives that reach the threshold."""

    members: DataFrame
    links: DataFrame


def _bucket_counts(texts: DataFrame, words: int) -> np.ndarray:
    """Occurrences of all n-grams of all texts, summed in 2^18 hash buckets."""
    def count(batches):
        total = np.zeros(1 << COUNT_BITS, dtype=np.int64)
        for batch in batches:
            for grams in shingle_sets(batch.column(1), words):
                np.add.at(total, grams >> np.uint64(64 - COUNT_BITS), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["bucket", "n"])

    rows = map_texts(texts, count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << COUNT_BITS, dtype=np.int64)
    counts[rows["bucket"].to_numpy(dtype=np.int64)] = rows["n"].to_numpy(dtype=np.int64)
    return counts


def choose_prefix(others: np.ndarray, percent: int) -> tuple[int, int]:
    """(prefix length, matches to require) for a set whose n-grams, in order, occur in ``others`` more texts each.

    Costs are taken over the part of the prefix that meets sets of the same size.
    """
    n = len(others)
    overlap, alike = -(-percent * n // 100), -(-2 * percent * n // (100 + percent))
    reach = np.concatenate(([0], np.cumsum(others[:n - alike + MAX_MATCHES])))
    best = min(range(1, min(MAX_MATCHES, overlap) + 1),
               key=lambda l: l + reach[min(n - alike + l, n)] * (1 + VERIFY_COST / l))
    return n - overlap + best, best


def _prefixes(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Per text its set's size, order-free fingerprint (f1, f2), chosen prefix, matches to require, and parities."""
    counts = _bucket_counts(texts, words)
    noise = counts.mean() + 3 * np.sqrt(counts.mean())
    shared = texts.sparkSession.sparkContext.broadcast((counts, np.maximum(counts - noise - 1, 0)))

    def build(batches):
        order, others = shared.value
        for batch in batches:
            sizes, first, second, matches, prefixes, odd = [], [], [], [], [], []
            for grams in shingle_sets(batch.column(1), words):
                bucket = grams >> np.uint64(64 - COUNT_BITS)
                rank = np.argsort(order[bucket], kind="stable")
                length, need = choose_prefix(others[bucket[rank]], percent) if len(grams) else (0, 0)
                sizes.append(len(grams))
                first.append(int(grams.sum(dtype=np.uint64).view(np.int64)))
                second.append(int(mix(grams ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).view(np.int64)))
                matches.append(need)
                prefixes.append(grams[rank[:length]].view(np.int64))
                held = np.bincount((grams & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS) & 1
                odd.append(np.packbits(held.astype(np.uint8)).view(np.int64))
            ends = np.cumsum([0] + [len(p) for p in prefixes]).astype(np.int32)
            flat = np.concatenate(prefixes) if prefixes else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()),
                 pa.array(matches, pa.int32()), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)), pa.array(odd, pa.list_(pa.int64()))],
                ["id", "n", "f1", "f2", "matches", "prefix", "odd"])

    return map_texts(texts, build, "id long, n long, f1 long, f2 long, matches int, prefix array<long>, odd array<long>")


def _alike(percent: int) -> Column:
    """Whether the parities of the sets x and y allow that they are similar; null if a set has none.

    ``odd`` tells which of 2048 hash buckets hold an odd number of a set's n-grams. Every bucket
    in which two sets differ holds an n-gram that only one of them has.
    """
    differ = F.aggregate(F.zip_with("x.odd", "y.odd", lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda s, v: s + v)
    return (100 + percent) * differ <= (100 - percent) * (F.col("x.n") + F.col("y.n"))


def _plausible(pairs: DataFrame, table: DataFrame, percent: int) -> DataFrame:
    """``pairs`` without those that sizes and parities rule out."""
    facts = table.select("id", "n", "odd").dropDuplicates(["id"])
    return (pairs.join(facts.alias("x"), F.col("a") == F.col("x.id")).join(facts.alias("y"), F.col("b") == F.col("y.id"))
            .where(100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n"))
            .where(_alike(percent)).select("a", "b"))


def _meetings(split: DataFrame, percent: int) -> DataFrame:
    """Pairs x, y of different parts that share an n-gram early enough in both sets.

    Every such pair has a member outside the gram's main part, so only those look for partners.
    With the overlap that both sizes together ask for, the first ``matches`` common n-grams of
    two similar sets lie before a limit tighter than either prefix. Copies with many changes
    start with the n-grams that only they have, and so never meet. Nor do members of a crowd whose
    parities differ too much.
    """
    x, y = split.where("part <> main").alias("x"), split.alias("y")
    first = F.col("x.id") < F.col("y.id")
    early = lambda s: ((100 + percent) * (F.col(f"{s}.n") + F.least("x.matches", "y.matches") - 1 - F.col(f"{s}.at"))
                       >= percent * (F.col("x.n") + F.col("y.n")))
    reach = F.least("x.at", "y.at") + F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at"))
    return x.join(y, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.part") != F.col("y.part"))
                  & ((F.col("y.part") == F.col("y.main")) | first)
                  & (100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n")) & early("x") & early("y")
                  & ((100 + percent) * reach >= percent * (F.col("x.n") + F.col("y.n")))
                  & F.coalesce(_alike(percent), F.lit(True)))


def _candidates(split: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different parts that share enough of their prefixes to be similar.

    Shared n-grams up to the last one seen are all counted; what follows it bounds the rest.
    """
    side = lambda c, low: F.when((F.col("x.id") < F.col("y.id")) == low, F.col(f"x.{c}")).otherwise(F.col(f"y.{c}"))
    return (_meetings(split, percent).groupBy(side("id", True).alias("a"), side("id", False).alias("b"))
            .agg(F.count("*").alias("shared"), F.first(F.least("x.matches", "y.matches")).alias("need"),
                 F.first(F.col("x.n") + F.col("y.n")).alias("n"),
                 F.least(F.min(side("n", True) - side("at", True)), F.min(side("n", False) - side("at", False))).alias("rest"))
            .where(f"shared >= need and {100 + percent} * (shared + rest - 1) >= {percent} * n").select("a", "b"))


def _verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The candidate ``pairs`` (a, b) whose whole sets reach the threshold."""
    def sets(batches):
        for batch in batches:
            found = [g.view(np.int64) for g in shingle_sets(batch.column(1), words)]
            ends = np.cumsum([0] + [len(g) for g in found]).astype(np.int32)
            flat = np.concatenate(found) if found else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], ["id", "grams"])

    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    grams = saved(map_texts(rows_with_ids(texts, "id", ids), sets, "id long, grams array<long>")
                  .dropDuplicates(["id"]), "grams")
    both = (pairs.join(grams.withColumnsRenamed({"id": "a", "grams": "x"}), "a")
            .join(grams.withColumnsRenamed({"id": "b", "grams": "y"}), "b")
            .select("a", "b", F.size("x").alias("nx"), F.size("y").alias("ny"),
                    F.size(F.array_intersect("x", "y")).alias("common")))
    return both.where(100 * F.col("common") >= percent * (F.col("nx") + F.col("ny") - F.col("common"))).select("a", "b")


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                  percent: int = 80, all_links: bool = False) -> SimilarTexts:
    """Find texts whose n-gram sets have a Jaccard similarity of ``percent`` / 100 or more.

    By default ``links`` connect every group of similar texts without listing all its pairs;
    ``all_links`` asks for every linked pair of representatives, whose number can grow with
    the square of a group. Null texts are empty; empty texts, and rows with a null id, link
    with nothing. Rows that repeat an id count as one text. Other columns are ignored.
    """
    texts = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("string").alias("text"))
    table = saved(_prefixes(texts, words, percent), "prefixes")
    key = ["n", "f1", "f2"]
    classes = table.where("n > 0 and id is not null").groupBy(*key).agg(F.min("id").alias("representative"), F.count("*").alias("size"))
    members = saved(table.select("id", *key).join(classes, key, "left")
                    .select("id", F.col("n").alias("n_shingles"),
                            F.when(F.col("id").isNotNull(), F.col("representative")).alias("representative"), "size"), "members")
    copies = members.where("size > 1 and id <> representative").select("id")
    postings = (rows_without_ids(table.where("n > 0 and id is not null"), "id", copies)
                .select("id", "n", "matches", F.posexplode("prefix").alias("at", "gram"))
                .select("gram", "id", F.expr("(n << 32) | (at << 3) | matches").alias("info")))
    leaders = (postings.groupBy("gram").agg(F.min(F.struct(F.expr("(info >> 3) & 536870911").alias("at"), "id", F.expr("info >> 32").alias("n"))).alias("first"),
                                            F.min("id").alias("low"), F.max("id").alias("high"))
               .where("low < high").select("gram", F.col("first.id").alias("leader"), F.col("first.n").alias("leader_n")))
    postings = saved(postings.join(leaders, "gram").select("gram", "id", "leader", "leader_n", F.expr("info >> 32").alias("n"),
                                                           F.expr("(info >> 3) & 536870911").alias("at"), F.expr("info & 7").alias("matches")), "postings")
    links = None
    if not all_links:
        stars = saved(postings.where(f"id <> leader and 100 * least(n, leader_n) >= {percent} * greatest(n, leader_n)")
                      .select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct(), "stars")
        links = saved(_verified(saved(_plausible(stars, table, percent), "plausible"), texts, words, percent), "links")
        groups = connected_components(links)
        postings = postings.join(groups, postings["id"] == groups["node"], "left").withColumn("part", F.coalesce("component", "id"))
    else:
        postings = postings.withColumn("part", F.col("id"))

    main = (postings.groupBy("gram", "part").agg(F.count("*").alias("size")).groupBy("gram")
            .agg(F.max_by("part", "size").alias("main"), F.sum("size").alias("texts"), F.count("*").alias("parts")).where("parts > 1").drop("parts"))
    split = saved(postings.select("gram", "id", "n", "at", "matches", "part").join(main, "gram"), "split")
    crowded = F.col("texts") > CROWD
    split = saved(split.where(crowded).join(table.select("id", "odd").dropDuplicates(["id"]), "id")
                  .unionByName(split.where(~crowded).withColumn("odd", F.lit(None).cast("array<long>"))), "crowds")
    across = _candidates(split, percent)
    if links is None:
        return SimilarTexts(members.drop("size"), _verified(saved(_plausible(across, table, percent), "plausible"), texts, words, percent))
    return SimilarTexts(members.drop("size"), links.unionByName(
        _verified(saved(_plausible(across.join(stars, ["a", "b"], "left_anti"), table, percent), "plausible"), texts, words, percent)))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                   percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id) per row: the smallest id reachable over links, itself included.

    Rows with a null id get a null component.
    """
    found = similar_texts(docs, id_col, text_col, words, percent)
    groups = connected_components(found.links)
    members = found.members
    return (members.join(groups, members["representative"] == groups["node"], "left")
            .select(members["id"].alias(id_col), "n_shingles",
                    F.coalesce("component", "representative", "id").alias("component_id")))


def document_similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word sequences."""
    return similar_groups(read_table(spark, data_dir, "documents"), words=4, percent=85)

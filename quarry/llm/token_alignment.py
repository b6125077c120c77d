"""Alignment of two tokenizers: which tokens of one cover the same bytes as which tokens of the other.

Both tokenizers cut a text into tokens whose bytes, joined, are the text. Where tokens of both end
at the same byte, the text is cut into groups; all tokens inside a group are linked. How many
documents hold a pair of ids linked tells how well one id stands for the other.

Tokens never reach over the start of a word, so a task aligns every distinct piece of its texts
once, in Arrow: token lists are flattened with their parent pieces, summed lengths give the byte
where each token ends, and hash joins on (piece, end) and then on the group give cuts and links.
Grouped tables count the pairs of each document. Spark merges the counts of all tasks and hands
each block of documents the counts of its own pairs only.
"""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.byte_bpe import byte_characters
from quarry.llm.tables import map_texts, read_table, saved

#: Characters of text that a task aligns at a time, and distinct pieces that it remembers; both bound what it holds.
CHARACTERS_AT_ONCE = 2_000_000
MAX_KNOWN = 450_000
#: New pieces that are encoded at a time.
PIECES_AT_ONCE = 10_000
#: Distinct pairs that a task counts before it passes their counts on.
PAIRS_AT_ONCE = 500_000

ALIGNED = "block long, doc long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def _slices(offsets: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Positions of the elements of each listed row, row after row."""
    sizes = offsets[rows + 1] - offsets[rows]
    return np.repeat(offsets[rows] - _offsets(sizes)[:-1], sizes) + np.arange(sizes.sum())


class Vocabularies:
    """A byte-level tokenizer A and a sentencepiece model B, with the bytes of every token."""

    def __init__(self, serialized: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(serialized)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.letters = dict(enumerate(byte_characters()))
        letters = {c: b for b, c in self.letters.items()}
        words = self.a.get_vocab()
        self.bytes_a = [b""] * (max(words.values()) + 1)
        for word, n in words.items():
            self.bytes_a[n] = bytes(map(letters.get, word)) if all(c in letters for c in word) else word.encode()
        names = [self.b.id_to_piece(n) for n in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(n) else p.replace("▁", " ").encode() for n, p in enumerate(names)]
        # B has no notion of words: texts may be cut before a space or a line only if no token reaches over one.
        self.by_words = not any(re.search("[^▁]▁|\n", p) for p in names)

    def encode(self, pieces: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of each piece. B adds a space before every text; a line break after it keeps that space apart."""
        tokenize, letters = self.a.model.tokenize, self.letters
        # A space and letters are never split before the merges, so the merges alone give their ids.
        a = [[t.id for t in tokenize(p.encode().decode("latin-1").translate(letters))] if p[1:].isalpha() and p[0] == " " else None for p in pieces]
        others = [n for n, ids in enumerate(a) if ids is None]
        for n, e in zip(others, self.a.encode_batch_fast([pieces[n] for n in others], add_special_tokens=False)):
            a[n] = e.ids
        if self.by_words:
            return a, [ids[2:] for ids in self.b.encode(["\n" + p for p in pieces], num_threads=1)]
        return a, self.b.encode([p[1:] for p in pieces], num_threads=1)


def _tokens(lists: list[list[int]], sizes: pa.Array) -> pa.Table:
    """piece, id and end of every token: the bytes of its piece up to its own last one."""
    lists = pa.array(lists, pa.list_(pa.int64()))
    piece, ids = pc.list_parent_indices(lists), lists.flatten()
    total = np.concatenate([[0], pc.cumulative_sum(sizes.take(ids)).to_numpy()])
    before = total[lists.offsets.to_numpy()[:-1]]
    return pa.table({"piece": piece.cast(pa.int64()), "id": ids, "end": total[1:] - before[piece.to_numpy()]})


def _id_lists(tokens: pa.Table, groups: int) -> pa.Array:
    """The ids of each group as comma-joined text."""
    offsets = np.searchsorted(tokens.column("group").to_numpy(), np.arange(groups + 1))
    texts = tokens.column("id").combine_chunks().cast(pa.string())
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), texts), ",")


class Pieces:
    """Alignments of the distinct pieces met so far, numbered in the order they came."""

    def __init__(self, words: Vocabularies):
        self.words = words
        self.sizes_a, self.sizes_b = (pa.array([len(b) for b in table], pa.int64()) for table in (words.bytes_a, words.bytes_b))
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.counts = np.zeros((0, 4), np.int64)
        self.sound, self.pairs, self.starts = np.zeros(0, bool), np.zeros(0, np.int64), np.zeros(1, np.int64)
        self.texts: list[str] = []

    @staticmethod
    def _spelled(lists: list[list[int]], table: list[bytes], pieces: list[str]) -> np.ndarray:
        """Whether the tokens of each piece spell it."""
        spell = lambda ids: b"".join(map(table.__getitem__, ids))
        return np.fromiter((spell(ids) == p.encode() for ids, p in zip(lists, pieces)), bool, len(pieces))

    def learn(self, pieces: list[str]) -> None:
        a, b = self.words.encode(pieces)
        sound = self._spelled(a, self.words.bytes_a, pieces) & self._spelled(b, self.words.bytes_b, pieces)
        if not sound.all():
            a, b = ([ids if good else [] for ids, good in zip(lists, sound)] for lists in (a, b))
        a, b = _tokens(a, self.sizes_a), _tokens(b, self.sizes_b)

        cuts = a.select(["piece", "end"]).join(b.select(["piece", "end"]), ["piece", "end"], join_type="inner", use_threads=False)
        place = lambda table: (table.column("piece").to_numpy() << 32) + table.column("end").to_numpy()
        ends = np.sort(place(cuts))
        a, b = (t.append_column("group", pa.array(np.searchsorted(ends, place(t)))) for t in (a, b))
        links = a.select(["group", "piece", "id"]).join(b.select(["group", "id"]), "group", join_type="inner", right_suffix="_b", use_threads=False)

        count = lambda numbers: np.bincount(numbers, minlength=len(pieces))
        of_link, groups = links.column("piece").to_numpy(), count(ends >> 32)
        pairs = ((links.column("id").to_numpy() << 32) + links.column("id_b").to_numpy())[np.argsort(of_link, kind="stable")]
        texts = pc.binary_join_element_wise(_id_lists(a, len(ends)), _id_lists(b, len(ends)), "|")
        texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(_offsets(groups), pa.int32()), texts), ";")

        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        counts = np.column_stack([count(a.column("piece").to_numpy()), count(b.column("piece").to_numpy()), groups, count(of_link)])
        self.counts, self.sound = np.concatenate([self.counts, counts]), np.concatenate([self.sound, sound])
        self.pairs = np.concatenate([self.pairs, pairs])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts[:, 3])])
        self.texts += texts.to_pylist()


class Aligner:
    """Aligns batches of texts."""

    def __init__(self, serialized: str, model: bytes):
        self.pieces = Pieces(Vocabularies(serialized, model))
        self.irregular = re.compile(r"\s\s|[^\S \n]|^\s|\s$").search
        self.cut = re.compile(r"(?<=\S)(?=[ \n]\S)").split

    def _cut(self, text: str) -> list[str]:
        """A space and ``text``, cut before every single space or line break between words."""
        if not self.pieces.words.by_words:
            return [" " + text]
        if self.irregular(text):
            return self.cut(" " + text)
        return [w if w[0] == "\n" else " " + w for w in text.replace("\n", " \n").split(" ")]

    def align(self, texts: list[str]) -> list[pa.Array]:
        """The columns of ``ALIGNED`` after the first two, one row per text."""
        cut = [self._cut(t) if t else [] for t in texts]
        distinct = set().union(*cut)
        if len(self.pieces.known) + len(distinct) > MAX_KNOWN:
            self.pieces.clear()
        new = list(distinct.difference(self.pieces.known))
        for start in range(0, len(new), PIECES_AT_ONCE):
            self.pieces.learn(new[start:start + PIECES_AT_ONCE])
        number = self.pieces.known.__getitem__
        numbers = [np.fromiter(map(number, parts), np.int64, len(parts)) for parts in cut]
        # A text with a piece that either tokenizer changes has no tokens.
        numbers = [n if self.pieces.sound[n].all() else n[:0] for n in numbers]
        sizes = np.array([len(n) for n in numbers])
        flat, offsets = np.concatenate(numbers), _offsets(sizes)
        totals = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(self.pieces.counts[flat], axis=0)])
        totals = totals[offsets[1:]] - totals[offsets[:-1]]
        text = self.pieces.texts.__getitem__
        digests = [hashlib.sha256(";".join(map(text, n.tolist())).encode()).hexdigest() if len(n) else "" for n in numbers]

        met = pa.table({"doc": np.repeat(np.arange(len(texts)), sizes), "piece": flat})
        met = met.group_by(["doc", "piece"], use_threads=False).aggregate([([], "count_all")])
        piece = met.column("piece").to_numpy()
        links = self.pieces.counts[piece, 3]
        held = pa.table({"doc": np.repeat(met.column("doc").to_numpy(), links), "pair": self.pieces.pairs[_slices(self.pieces.starts, piece)],
                         "times": np.repeat(met.column("count_all").to_numpy(), links)})
        held = held.group_by(["doc", "pair"], use_threads=False).aggregate([("times", "sum")])
        order = np.argsort(held.column("doc").to_numpy(), kind="stable")
        ends = pa.array(np.searchsorted(held.column("doc").to_numpy()[order], np.arange(len(texts) + 1)), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(held.column(c).to_numpy()[order], kind)) for c, kind in (("pair", pa.int64()), ("times_sum", pa.int32()))]
        return [*(pa.array(column) for column in totals.T), pa.array(digests), *lists]


def _runs(texts: pa.Array):
    """Start and length of runs of texts that hold a bounded number of characters, or one long text."""
    sizes, start, held = pc.fill_null(pc.utf8_length(texts), 0).to_pylist(), 0, 0
    for n, size in enumerate(sizes):
        if n > start and held + size > CHARACTERS_AT_ONCE:
            yield start, n - start
            start, held = n, 0
        held += size
    if len(sizes):
        yield start, len(sizes) - start


def _aligned(docs: DataFrame, serialized: str, model: bytes) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast((serialized, model))

    def run(batches):
        aligner, block = Aligner(*shared.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, length in _runs(batch.column(1)):
                part, block = batch.slice(start, length), block + 1
                columns = aligner.align([t or "" for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(length, block)), part.column(0), *columns],
                                                 [c.split()[0] for c in ALIGNED.split(", ")])

    return map_texts(docs, run, ALIGNED)


def _pair_counts(batches):
    """Documents per block and pair, as far as one task has seen them."""
    held, rows = [], 0

    def merged() -> pa.RecordBatch:
        table = pa.concat_tables(held).group_by(["block", "pair"], use_threads=False).aggregate([("docs", "sum")])
        return table.select(["block", "pair", "docs_sum"]).rename_columns(["block", "pair", "docs"]).combine_chunks().to_batches()

    for batch in batches:
        pairs = batch.column("pairs")
        table = pa.table({"block": batch.column("block").take(pc.list_parent_indices(pairs)), "pair": pairs.flatten()})
        table = table.group_by(["block", "pair"], use_threads=False).aggregate([([], "count_all")])
        held.append(table.select(["block", "pair", "count_all"]).rename_columns(["block", "pair", "docs"]))
        rows += table.num_rows
        if rows > PAIRS_AT_ONCE:
            yield from merged()
            held, rows = [], 0
    if held:
        yield from merged()


def _with_counts(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """The documents of one block with the corpus-wide counts of their links summed."""
    docs = docs.combine_chunks()
    order = np.argsort(counts.column("pair").to_numpy())
    pairs, count, best = (counts.column(c).to_numpy()[order] for c in ("pair", "docs", "best"))
    lists = docs.column("pairs").combine_chunks()
    at = np.searchsorted(pairs, lists.flatten().to_numpy())
    times = docs.column("times").combine_chunks().flatten().to_numpy().astype(np.int64)
    offsets = _offsets(pc.list_value_length(lists).to_numpy())
    found = docs.drop_columns(["block", "pairs", "times"])
    for name, value in (("n_best", best), ("count_sum", count)):
        total = _offsets(value[at] * times) if len(at) else np.zeros(1, np.int64)
        found = found.append_column(name, pa.array(total[offsets[1:]] - total[offsets[:-1]]))
    return found


def align_tokens(docs: DataFrame, serialized: str, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Links between the tokens of two tokenizers: (documents, pairs).

    ``documents`` has one row per row of ``docs``: its id, n_a and n_b tokens, n_groups, n_links, groups_sha256 of its
    groups of ids written as ``a1,a2|b1;a3|b2,b3``, n_best links whose pair is the most frequent of its A id, ties
    included, and count_sum of the counts of its links. ``pairs`` has each pair of ids, a and b, with the number of
    documents that hold it linked and whether it is the most frequent of its A id.

    A encodes a space and the text, B the text, before which it adds a space itself. Null and empty texts, and texts that
    either tokenizer does not give back byte by byte, have no tokens: zeros and an empty digest. Null and repeated ids
    pass through. A repeated row counts as a further document.
    """
    texts = docs.select(docs[id_col].cast("long").alias("doc"), docs[text_col].cast("string").alias("text"))
    aligned = saved(_aligned(texts, serialized, model), "aligned")
    seen = saved(aligned.select("block", "pairs").mapInArrow(_pair_counts, "block long, pair long, docs long"), "block_pairs")
    counts = seen.groupBy("pair").agg(F.sum("docs").alias("docs")).withColumn("a", F.shiftright("pair", 32))
    counts = saved(counts, "pair_counts")
    highest = counts.groupBy("a").agg(F.max("docs").alias("highest"))
    counts = counts.join(highest, "a").select("pair", "docs", (F.col("docs") == F.col("highest")).cast("long").alias("best"))
    known = seen.select("block", "pair").distinct().join(counts, "pair")
    schema = f"`{id_col}` long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    found = aligned.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        lambda part, own: _with_counts(part, own).rename_columns({"doc": id_col}), schema)
    pairs = counts.select(F.shiftright("pair", 32).cast("int").alias("a"), F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int").alias("b"), "docs", F.expr("best = 1").alias("best"))
    return found, pairs


def document_alignment(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """How the tokens of a byte-level tokenizer and of a sentencepiece model align in every document."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        serialized = file.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    found, _ = align_tokens(read_table(spark, data_dir, "documents"), serialized, model)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

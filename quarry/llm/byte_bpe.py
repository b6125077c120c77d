"""Byte-level BPE encoding and decoding of text columns with the ``tokenizers`` library.

The library works on characters, so each of the 256 bytes stands for one printable character.
Vocabulary and merges in that alphabet follow from a rank file alone. Decoding maps tokens
back to bytes; a character whose bytes are split over tokens is whole again once they are joined.

Invented or rare words aside, texts repeat their pieces. The split pattern never joins what
a single space separates, so each Arrow batch is cut at those spaces, and only pieces not met
before in the task are given to the library, many words in one call.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import map_texts, read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts cut into pieces at a time, and pieces remembered per task; both bound what a task holds.
ROWS_AT_ONCE = 250
MAX_CACHED = 600_000
WORDS_AT_ONCE = 128
#: What keeps a text from being cut at every space and line end: white space of other kinds, or two in a row.
UNEVEN = [a + b for a in " \n" for b in " \n"] + [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself where printable, else the next one from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from lines of base64 and rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two parts left when ``token`` is built from its bytes by all earlier merges."""
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        at = min(range(len(parts) - 1), key=lambda i: ranks.get(parts[i] + parts[i + 1], len(ranks)))
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


def tokenizer_from_ranks(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> str:
    """A serialized tokenizer without special tokens that encodes by ``ranks``."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    chars = byte_characters()
    spell = lambda token: "".join(chars[b] for b in token)
    merges = [tuple(map(spell, _last_merge(t, ranks))) for t in sorted(ranks, key=ranks.get) if len(t) > 1]
    tokenizer = Tokenizer(models.BPE({spell(t): i for t, i in ranks.items()}, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(pattern), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer.to_str()


class Encoder:
    """Encodes batches of texts to little-endian 32-bit ids, remembering the pieces it has met."""

    def __init__(self, serialized: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(serialized)
        self.tokenizer.encode_special_tokens = True
        self.merger = Tokenizer(self.tokenizer.model)
        self.plain: dict[str, bytes] = {}
        self.spaced: dict[str, bytes] = {}
        self.cut = re.compile(r"(?<=\S)(?= \S)").split
        self.word = re.compile(r"(\w+)([^\w\s]*)").fullmatch
        self.letters = {b: c for b, c in enumerate(byte_characters())}
        self.signs = {"": b""}
        vocabulary = self.tokenizer.get_vocab()
        space = self.letters[ord(" ")]
        self.opens = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith(space)]] = True
        # Merges never cross the space between two words if no token has one after anything but white space.
        no_break = "\u00a0".encode().decode("latin-1").translate(self.letters)
        self.apart = not re.search(f"[^{space}\\n](?<!{no_break}){space}", "\n".join(vocabulary))

    def _match_ids(self, text: str) -> bytes:
        """Ids of one match of the split pattern."""
        found = self.tokenizer.model.tokenize(text.encode().decode("latin-1").translate(self.letters))
        return b"".join([t.id.to_bytes(4, "little") for t in found])

    def _word_ids(self, words: list[str], before: str) -> list[bytes]:
        """Ids of words of letters only, each after ``before``; words after a space are merged many at a time."""
        if before != " " or not self.apart:
            return [self._match_ids(before + word) for word in words]
        found = []
        for at in range(0, len(words), 64 * WORDS_AT_ONCE):
            lines = [" " + " ".join(words[i:i + WORDS_AT_ONCE]) for i in range(at, min(at + 64 * WORDS_AT_ONCE, len(words)), WORDS_AT_ONCE)]
            lines = [line.encode().decode("latin-1").translate(self.letters) for line in lines]
            ids = np.concatenate([np.array(e.ids, dtype="<u4") for e in self.merger.encode_batch_fast(lines, add_special_tokens=False)])
            starts, data = (4 * np.flatnonzero(self.opens[ids])).tolist(), ids.tobytes()
            found += [data[a:b] for a, b in zip(starts, [*starts[1:], len(data)])]
        return found

    def _learn(self, known: dict[str, bytes], pieces: set[str], before: str) -> None:
        """Add the ids of each piece after ``before``; a word, and signs after it, are known to be one match each."""
        if len(known) > MAX_CACHED:
            known.clear()
            self.signs = {"": b""}
        new = pieces.difference(known)
        words = list(filter(str.isalpha, new))
        known.update(zip(words, self._word_ids(words, before), strict=True))
        ended, others = [], []
        for piece in new.difference(words):
            parts = self.word(piece)
            if parts and parts[1].isalpha():
                ended.append((piece, *parts.groups()))
            else:
                others.append(piece)
        stems = list({word for _, word, _ in ended}.difference(known))
        stem_ids = dict(zip(stems, self._word_ids(stems, before), strict=True))
        for piece, word, signs in ended:
            if signs not in self.signs:
                self.signs[signs] = self._match_ids(signs)
            known[piece] = (known.get(word) or stem_ids[word]) + self.signs[signs]
        encoded = self.tokenizer.encode_batch_fast([before + piece for piece in others], add_special_tokens=False)
        known.update((piece, np.array(e.ids, dtype="<u4").tobytes()) for piece, e in zip(others, encoded, strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        # A text is a list of lines, a line its first piece and the pieces that follow a space.
        texts = [[(None, self.cut(t))] if any(map(t.__contains__, UNEVEN)) else [(w[0], w[1:]) for w in (line.split(" ") for line in t.split("\n"))]
                 for t in texts]
        odd = [rest for t in texts for first, rest in t if first is None]
        self._learn(self.plain, {first for t in texts for first, _ in t if first is not None}.union(["\n"], *odd), "")
        self._learn(self.spaced, set().union(*[rest for t in texts for first, rest in t if first is not None]), " ")
        plain, spaced = self.plain, self.spaced
        return [b"".join(map(plain.__getitem__, t[0][1])) if t[0][0] is None else
                plain["\n"].join([plain[first] + b"".join(map(spaced.__getitem__, rest)) for first, rest in t]) for t in texts]


def encoded_batches(batches, serialized: str):
    """(ids, encodings) of Arrow batches of (id, text); null texts are empty."""
    encoder = Encoder(serialized)
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            yield part.column(0), encoder.encode([t or "" for t in part.column(1).to_pylist()])


def encode(docs: DataFrame, serialized: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids): each text's token ids as little-endian unsigned 32-bit integers, one row per input row.

    Null counts as empty, and an empty text has no ids. Null and repeated ids pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(serialized)

    def run(batches):
        for ids, found in encoded_batches(batches, shared.value):
            yield pa.RecordBatch.from_arrays([ids, pa.array(found, pa.binary())], [id_col, "ids"])

    return map_texts(docs.select(docs[id_col].cast("long").alias(id_col), docs[text_col].cast("string")), run, f"`{id_col}` long, ids binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int], offsets: bool = False) -> DataFrame:
    """``encoded`` (id, ids) with the decoded ``bytes``, and on request each token's first character in the text.

    A token that starts inside a character is given that character's position.
    """
    shared = encoded.sparkSession.sparkContext.broadcast({i: t for t, i in ranks.items()})
    key = encoded.columns[0]

    def run(batches):
        table = shared.value
        for batch in batches:
            tokens = [[table[i] for i in np.frombuffer(ids, dtype="<u4").tolist()] for ids in batch.column(1).to_pylist()]
            out = [pa.array([b"".join(t) for t in tokens], pa.binary())]
            if offsets:
                out.append(pa.array([_starts(t) for t in tokens], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *out], [key, "ids", "bytes", "starts"][:2 + len(out)])

    return map_texts(encoded, run, f"`{key}` long, ids binary, bytes binary" + ", starts array<int>" * offsets)


def _starts(tokens: list[bytes]) -> np.ndarray:
    data = np.frombuffer(b"".join(tokens), dtype=np.uint8)
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    return character[np.cumsum([0, *map(len, tokens[:-1])])].astype(np.int32) if tokens else np.zeros(0, np.int32)


def document_tokens(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Token count per document, and digests of its ids and of the bytes they decode to."""
    ranks = read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = encode(read_table(spark, data_dir, "documents"), tokenizer_from_ranks(ranks))
    return decode(encoded, ranks).select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                                         F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))

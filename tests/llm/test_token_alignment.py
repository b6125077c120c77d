"""Token links against a plain version that walks through both token lists. All texts are made up for the test."""
import hashlib
import os
from collections import Counter, defaultdict

import pytest

from quarry.llm import token_alignment
from quarry.llm.token_alignment import align_tokens

TEXTS = ["One plain sentence, and a second one.", "one  two   three\n\n\n four\t five \n six", " leads", "trails ", "  ", " ", "\n", "\n\nnext\nlines\n", "", None,
         "naïve café Straße ÅÄÖ Ελληνικά 日本語のテキスト 👩‍👩‍👧 \u0000 end", "not▁a space", "<s> </s> <|endoftext|> <unk>", "can't won't I'll   they've",
         "x" * 5000, "a b " * 3000, "12345 6,789.00 -> a+b==c; {}[]()", " non breaking wide", "\r\nwindows\r\nlines", "One plain sentence, and a second one."]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def plain_links(serialized, model, texts):
    words, rows, held = token_alignment.Vocabularies(serialized, model), [], Counter()
    for text in texts:
        a = words.a.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = words.b.encode(text) if text else []
        if any(b"".join(table[n] for n in ids) != (" " + (text or "")).encode() for ids, table in ((a, words.bytes_a), (b, words.bytes_b))):
            rows.append(None)
            continue
        groups, left, right, apart = [], [], [], 0
        a.reverse(), b.reverse()
        while a or b:
            if apart <= 0:
                left.append(a.pop())
                apart += len(words.bytes_a[left[-1]])
            else:
                right.append(b.pop())
                apart -= len(words.bytes_b[right[-1]])
            if apart == 0:
                groups.append((left, right))
                left, right = [], []
        links = Counter((x, y) for g in groups for x in g[0] for y in g[1])
        held.update(links.keys())
        rows.append((groups, links))
    highest = defaultdict(int)
    for (x, _), n in held.items():
        highest[x] = max(highest[x], n)
    out = []
    for row in rows:
        if row is None:
            out.append((0, 0, 0, 0, "", 0, 0))
            continue
        groups, links = row
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        out.append((sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), sum(links.values()), hashlib.sha256(text.encode()).hexdigest(),
                    sum(n for p, n in links.items() if held[p] == highest[p[0]]), sum(n * held[p] for p, n in links.items())))
    return out, held, highest


@pytest.mark.parametrize("characters,known", [(4_000_000, 200_000), (3000, 40)])
def test_links_equal_a_plain_walk(spark, monkeypatch, files, characters, known):
    monkeypatch.setattr(token_alignment, "CHARACTERS_AT_ONCE", characters)
    monkeypatch.setattr(token_alignment, "MAX_KNOWN", known)
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(TEXTS)], "doc_id long, text string, block string")
    found, pairs = align_tokens(docs, *files)
    expected, held, highest = plain_links(*files, TEXTS)
    got = {r.doc_id: tuple(r)[1:] for r in found.collect()}
    assert got == dict(enumerate(expected))
    assert {(r.a, r.b): (r.docs, r.best) for r in pairs.collect()} == {p: (n, n == highest[p[0]]) for p, n in held.items()}


def test_null_and_repeated_ids_and_no_rows(spark, files):
    table = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    found, _ = align_tokens(table([(None, "word"), (1, "word"), (1, "word")]), *files)
    assert sorted(((r.doc_id, r.n_a, r.count_sum) for r in found.collect()), key=str) == [(1, 1, 3), (1, 1, 3), (None, 1, 3)]
    assert align_tokens(table([]), *files)[0].count() == 0

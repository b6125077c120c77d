"""Web pages and embeddings against brute force, on small rows made up for the tests."""
import gzip
import hashlib
import io
import tracemalloc

import numpy as np
import pytest

from quarry.llm import embedding_dedup, html_text, warc
from quarry.session import work_path


@pytest.mark.parametrize("per_cell,block", [(20_000, 2000), (30, 17)])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, per_cell, block):
    monkeypatch.setattr(embedding_dedup, "VECTORS_PER_CELL", per_cell)
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(40, 8))
    vectors = [*(base[i % 40] + rng.normal(scale=0.25, size=8) for i in range(200)), *[base[0]] * 30, base[0] * 3]
    rows = [(i, v.tolist(), i % 2, "x") for i, v in enumerate(vectors)]
    odd = [(900, None, 1, "x"), (901, [0.0] * 8, 1, "x"), (902, [float("nan")] * 8, 1, "x"), (903, [None, 1.0], 1, "x"), (904, base[0].tolist(), None, "x"), (905, [], 0, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, cell string")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.arange(len(vectors)) % 2
    links = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(links, False)
    root = np.arange(len(vectors))
    for _ in range(len(vectors)):
        root = np.minimum(root, np.where(links, root, len(vectors)).min(1))
    found = {r.vec_id: tuple(r)[1:] for r in embedding_dedup.near_duplicates(table).collect()}
    assert links.sum() > 400
    assert found == {**{i: (int(links[i].sum()), int(root[i]), bool(root[i] == i)) for i in range(len(vectors))}, **{i: (0, i, True) for i in range(900, 906)}}


def test_no_vectors(spark):
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


PAGE = """<html><head><title>Menu</title><style>p{}</style><script>var a = "</p>"</script></head><body><header>Site name</header>
<nav><ul><li><a href=x>Home</a><li><a href=y>News</a></ul></nav><div class="cookie notice">We use cookies, as everyone does.</div>%s
<aside>Read also: other long stories, with commas, and more.</aside><div id="comments"><p>First comment, quite long, with many words.</p></div>
<form><label>Name</label><input></form><footer>Imprint</footer></body></html>"""


@pytest.mark.parametrize("wrap", ["<article>%s</article>", "<div class='post-body'>%s</div>", "<main><div>%s</div></main>"])
def test_main_text_without_boilerplate(wrap):
    body = "<h1>A  title</h1><p>First &amp; <b>bold</b> text,\n with marks. It goes on for a while.<p>Second one, closed by the end.</p>"
    assert html_text.main_text(PAGE % (wrap % body)) == "A title\nFirst & bold text, with marks. It goes on for a while.\nSecond one, closed by the end."


def test_all_sections_of_an_article_stay():
    long, short = "Some words, and then some more. " * 16, "Some words, and then some more. " * 6
    sections = [[long] * 3, [short] * 3, ["One short remark."]]
    body = "".join(f"<div><h2>Part</h2>{''.join(f'<p>{p}</p>' for p in ps)}</div>" for ps in sections)
    expected = [line.strip() for ps in sections for line in ["Part", *ps]]
    assert html_text.main_text(PAGE % body).split("\n") == expected
    assert html_text.main_text(PAGE % f"<div><div><a href=x>Older</a></div><section>{body}</section></div>").split("\n") == expected


@pytest.mark.parametrize("wrap", ["<form>%s</form>", "<div class='content has-sidebar'>%s</div>", "<header>%s"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_wrapped_pages_keep_their_text(wrap, tag):
    text = "A sentence, with a few words in it. " * 9
    page = wrap % f"<nav>Home</nav><{tag}><p>{text}</p><p>{text}</p></{tag}><div class=comments><p>Nice, thanks.</p></div>"
    assert html_text.main_text(f"<body>{page}</body>") == "\n".join([text.strip()] * 2)


def test_long_comments_are_no_article():
    comments = "<div id=comments>" + "<p>One more comment, with some words.</p>" * 50 + "</div>"
    assert html_text.main_text(f"<main><article><p>{'The article itself. ' * 30}</p></article>{comments}</main>") == ("The article itself. " * 30).strip()


@pytest.mark.parametrize("page,length", [("<div>word " * 20_000, 99_999), ("<div>" * 20_000 + "deep", 4), ("<div>a" * 9000 + "</span></p></b></table>" * 9000, 17_999)])
def test_memory_follows_the_length_of_malformed_pages(page, length):
    tracemalloc.start()
    assert len(html_text.main_text(page)) == length
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 50e6


def test_pages_without_content(spark):
    rows = [(1, None, None), (2, "u", ""), (3, "u", "<nav>Home</nav>"), (4, "u", "<p"), (5, "u", "plain"), (6, None, "<div>" * 3000 + "deep")]
    found = {r.page_id: r for r in html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[i].text for i in (1, 2, 3, 5, 6)] == ["", "", "", "plain", "deep"] and found[5].n_chars == 5


def test_archives_round_trip(spark):
    big = "é" * 600
    rows = [(1, "http://a", big, 0), (2, None, big, 0), (3, "u", "short", 0), (4, "u", "short", 0), (5, "bad\r\nurl", None, 0), (6, "u", big + "x", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, size int")
    folder = work_path(spark, "archives")
    archives = warc.write_archives(warc.page_records(pages), folder)
    index = warc.normalise(archives, folder)
    found = {r.page_id: r for r in warc.read_archives(index, folder).collect()}
    for i, _, html, _ in rows:
        data = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (found[i].record_type, found[i].refers_to) == (("revisit", 2) if i == 1 else ("response", None))
        assert found[i].payload == (None if i == 1 else data)
    files, _ = warc._open_folder(folder)
    for row in index.collect():
        with files.open_input_file(row.path) as archive:
            member = gzip.decompress(archive.read_at(row.length, row.offset))
        assert [h["warc-record-id"] for _, h, _ in warc.read_records(io.BytesIO(member))] == [row.record_id]
    assert warc.read_archives(warc.normalise(warc.write_archives(warc.page_records(pages.limit(0)), folder + "-none"), folder + "-none"), folder).count() == 0

import gzip
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from panelcast.llm.html_text import (BlockLabeller, block_features, extract_text, layout_page, main_texts, page_blocks, settled,
                                     trained_labeller)
from panelcast.llm.urls import filter_urls, spread_scores
from panelcast.llm.warc import archived_pages, packed_record, read_archive, read_warc, write_warc


def test_labeller_on_layouts_it_has_not_seen():
    draw, right, blocks = random.Random(77), 0, 0
    for _ in range(200):
        html, labels = layout_page(draw)
        found = page_blocks(html)
        assert len(found) == len(labels)
        chances = trained_labeller().predict([block_features(found)])[0]
        right += (settled(found, chances) == np.array(labels)).sum()
        blocks += len(labels)
    assert right / blocks > 0.99


def test_a_page_is_judged_alike_alone_and_beside_others():
    draw = np.random.default_rng(0)
    model = BlockLabeller()
    width = model.weights["ahead_inputs"].shape[0]
    pages = [draw.standard_normal((n, width)).astype(np.float32) for n in (3, 7)]
    alone = [model.predict([p])[0] for p in pages]
    for together, single in zip(model.predict(pages), alone):
        assert np.allclose(together, single, atol=1e-5)


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><p>no";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>A  headline &amp; more</h1><p>First <b>bold</b>&nbsp;text,<br>same block. It goes on for a while, as articles do.
<p>Second one with &lt;code&gt; and a <a href="/x">link</a> in the middle of it, and then some more words.</article>
<div class="comments"><div class="comment"><p>Great post, thanks</p></div></div><footer>Copyright</footer>"""


def test_extracted_text(spark):
    rows = [(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "u", "", "x"), (4, "u", "<nav><a>Home</a></nav>", None),
            (5, "u", "<p <<a \"' >", "x"), (1, "u", PAGE, "x")]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    texts = {r["page_id"]: r["text"] for r in got}
    assert len(got) == 6 and all(r["n_chars"] == len(r["text"]) for r in got)
    assert texts[1] == ("A headline & more\nFirst bold text, same block. It goes on for a while, as articles do.\n"
                        "Second one with <code> and a link in the middle of it, and then some more words.")
    assert texts[2] == texts[3] == texts[4] == ""
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize("icon", ["<svg/>", "<svg class='i' />", '<math display="block"/>'])
def test_text_after_a_self_closed_drawing_is_kept(icon):
    html = f"{icon}<p>One</p>{icon}<p>Two {icon} three</p><svg><text>no</text></svg><p>Four</p><script/><p>no</p>"
    assert [b.text for b in page_blocks(html)] == ["One", "Two", "three", "Four"]


def test_every_given_page_gives_its_article(data_root):
    found = 0
    for batch in pq.ParquetFile(f"{data_root}/sf0.1/pages.parquet").iter_batches(batch_size=500, columns=["html"]):
        htmls = [html or "" for html in batch.column(0).to_pylist()]
        for html, text in zip(htmls, main_texts(htmls, trained_labeller())):
            article = re.search("<article[^>]*>(.*?)</article>", html, re.S)
            if article:
                assert text == "\n".join(block.text for block in page_blocks(article[1]))
                found += 1
    assert found > 2_000


def test_an_unclosed_declaration_ends_with_the_page():
    assert [b.text for b in page_blocks("<p>One<!x></p><p>Two" + "<!" * 500_000)] == ["One", "Two"]


def test_one_long_page_does_not_stretch_the_others(monkeypatch):
    sizes = []
    padded = BlockLabeller._padded
    monkeypatch.setattr(BlockLabeller, "_padded", staticmethod(lambda pages: sizes.append((len(pages), max(map(len, pages)))) or padded(pages)))
    model = BlockLabeller()
    width = model.weights["ahead_inputs"].shape[0]
    chances = model.predict([np.zeros((n, width), np.float32) for n in [3] * 127 + [40_000, 0]])
    assert [len(c) for c in chances] == [3] * 127 + [40_000, 0]
    assert sizes == [(1, 40_000), (127, 3)]


RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def test_url_rules(spark):
    cases = [("http://A.Example.NET/en/x?q#f", "a.example.net", "/en/x", "example.net/en/", "allow"),
             ("https://example.net/de", "example.net", "/de", "net/", "block"),
             ("https://lone.net", "lone.net", "", None, "allow"),
             ("https://notexample.com/de/a", "notexample.com", "/de/a", None, "allow"),
             ("https://m.example.com/de/a", "m.example.com", "/de/a", "example.com/de/", "block"),
             ("https://m.example.com/en/a", "m.example.com", "/en/a", None, "allow"),
             ("http://x.org/fr/?a", "x.org", "/fr/", "org/fr/", "allow"), (None, "", "", None, "allow"),
             ("x.net/en/", "", "", None, "allow"), ("a://b://c/d", "b:", "//c/d", None, "allow")]
    # Enough other pages that no host is judged by a single one.
    more = [(100 + i, "https://m.example.com/en/b", None, 1) for i in range(5)]
    pages = spark.createDataFrame([(i, c[0], "<p>", 1) for i, c in enumerate(cases)] + more,
                                  "page_id long, url string, html string, host int")
    got = {r["page_id"]: tuple(r)[1:] for r in filter_urls(pages, RULES).collect()}
    assert len(got) == len(cases) + 5
    for i, case in enumerate(cases):
        assert got[i] == case[1:]
    assert filter_urls(pages.limit(0), RULES).count() == 0


def test_pages_of_hosts_that_link_to_blocked_ones(spark):
    link = "<a class=x href='https://bad.net/'>x</a>"
    rows = [(1, "https://bad.net/a", ""), (2, "https://friend.com/a", link * 3), (3, "https://friend.com/b", link),
            (4, "https://other.com/", "<a href='//friend.com/z'>"), (5, "https://clean.com/", "<a href='/local'>")]
    got = {r["page_id"]: r["verdict"] for r in filter_urls(
        spark.createDataFrame(rows, "page_id long, url string, html string"), RULES).collect()}
    assert got == {1: "block", 2: "block", 3: "block", 4: "block", 5: "allow"}


def test_many_links_to_a_blocked_host_do_not_excuse_each_other(spark):
    bad, good = "<a href='https://bad.net/'>x</a>", "<a href='https://fine.org/'>x</a>"
    rows = [(0, "https://bad.net/a", ""), (1, "https://fine.org/fr/", "<a href='https://vouched.com/'>x</a>"),
            (2, "https://vouched.com/", bad), (3, "https://far.com/", "<a href='https://h7.com/'>x</a>"),
            (4, "https://clean.com/", good)]
    rows += [(10 + i, f"https://h{i}.com/", bad) for i in range(200)]
    got = {r["page_id"]: r["verdict"] for r in filter_urls(
        spark.createDataFrame(rows, "page_id long, url string, html string"), RULES).collect()}
    assert {i for i, verdict in got.items() if verdict == "allow"} == {1, 2, 4}


def test_one_bad_link_among_many_is_forgiven(spark):
    links = "".join(f"<a href='https://site{i}.com/'>x</a>" for i in range(500))
    rows = [(1, "https://bad.net/", ""), (2, "https://portal.com/", links + "<a href='https://bad.net/'>x</a>"),
            (3, "https://half.com/", "<a href='https://bad.net/'>x</a><a href='https://ok.com/'>x</a>")]
    got = {r["page_id"]: r["verdict"] for r in filter_urls(
        spark.createDataFrame(rows, "page_id long, url string, html string"), RULES).collect()}
    assert got == {1: "block", 2: "allow", 3: "allow"}


def test_scores_solve_the_equations_of_both_graphs(spark):
    draw = np.random.default_rng(1)
    n = 12
    links = np.where(draw.random((n, n)) < 0.3, draw.integers(1, 5, (n, n)), 0)
    np.fill_diagonal(links, 0)
    seeds = draw.random((n, 2)) * (draw.random((n, 2)) < 0.4)
    rows = [(f"h{i}", f"h{j}", int(links[i, j])) for i in range(n) for j in range(n) if links[i, j]]
    got = {r["host"]: (r["trust"], r["distrust"]) for r in spread_scores(
        spark.createDataFrame(rows, "src string, dst string, n long"),
        spark.createDataFrame([(f"h{i}", *map(float, s)) for i, s in enumerate(seeds)],
                              "host string, trusted double, blocked double")).collect()}
    share = links / np.maximum(links.sum(1, keepdims=True), 1)
    trust = np.linalg.solve(np.eye(n) - 0.85 * share.T, seeds[:, 0])
    # Trusted seeds pass on only what they started with.
    received = np.linalg.solve(np.eye(n) - 0.85 * share * (1 - seeds[:, 0]), 0.85 * share @ seeds[:, 1])
    distrust = seeds[:, 1] + received
    for i in range(n):
        assert np.allclose(got.get(f"h{i}", (0, 0)), (trust[i], distrust[i]), atol=1e-3)


def test_archive_round_trip(spark, tmp_path):
    rows = [(3, "http://a/ü\r\nX: y", "same"), (2, "http://b/", "same"), (1, None, "é\r\n\r\nWARC/1.1\r\n"), (7, "u", None),
            (6, "u", ""), (9, "u", "other")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_warc(pages, f"{tmp_path}/a")
    got = {r["page_id"]: (r["payload_bytes"], r["record_type"], r["refers_to"]) for r in archived_pages(
        read_warc(spark, f"{tmp_path}/a")).collect()}
    assert got == {3: (4, "revisit", 2), 2: (4, "response", None), 1: (16, "response", None), 7: (0, "revisit", 6),
                   6: (0, "response", None), 9: (5, "response", None)}
    write_warc(pages, f"{tmp_path}/b", least_shared_bytes=5)
    assert {r["record_type"] for r in archived_pages(read_warc(spark, f"{tmp_path}/b")).collect()} == {"response"}
    write_warc(pages.limit(0), f"{tmp_path}/c")
    assert archived_pages(read_warc(spark, f"{tmp_path}/c")).count() == 0


def test_damage_to_a_written_archive_costs_one_record(spark, tmp_path):
    draw = random.Random(8)
    rows = [(i, f"http://a/{i}", draw.randbytes(400).hex()) for i in range(60)]
    write_warc(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), f"{tmp_path}/a")
    (content,) = [p.read_bytes() for p in (tmp_path / "a").glob("part-*")]
    assert gzip.decompress(content).count(b"WARC/1.1\r\n") == 60
    # Deliberately corrupted, made up for this test.
    for at in (len(content) // 3, len(content) * 9 // 10):
        damaged = bytearray(content)
        damaged[at] ^= 0x55
        found = list(read_archive(bytes(damaged)))
        assert sum(not r.get("problem") for r in found) == 59 and sum(bool(r.get("problem")) for r in found) == 1


def test_records_before_the_damage_in_one_long_member_are_read():
    draw = random.Random(9)
    content = bytearray(gzip.compress(b"".join(record(i, draw.randbytes(300).hex().encode()) for i in range(500))))
    # Deliberately corrupted, made up for this test.
    at = len(content) * 9 // 10
    content[at:at + 200] = b"\xff" * 200
    found = [r["record_id"] for r in read_archive(bytes(content)) if not r.get("problem")]
    assert len(found) > 440 and found == [f"urn:page:{i}" for i in range(len(found))]


def test_a_record_of_any_length_is_packed_whole():
    for size in (0, 10, (1 << 24) - 1, 1 << 24, 1 << 25):
        packed = packed_record(bytes(size)) + b"\0"
        assert len(gzip.decompress(packed)) == size


def record(number, payload):
    head = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:{number}>\r\nContent-Length: {len(payload)}"
    return f"{head}\r\n\r\n".encode() + payload + b"\r\n\r\n"


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_reading_goes_on_after_damage(pack):
    # Deliberately corrupted archives, made up for this test.
    draw = random.Random(6)
    parts = [pack(record(i, draw.randbytes(300))) for i in range(8)]
    damaged = bytearray(b"".join(parts))
    begin = len(parts[0]) + len(parts[1])
    damaged[begin + 3:begin + len(parts[2]) - 40] = b"\x00" * (len(parts[2]) - 43)
    cut = bytes(damaged[:-20])
    found = list(read_archive(cut))
    sound = [r["record_id"] for r in found if not r.get("problem")]
    gaps = [(r["at"], r["gap_bytes"]) for r in found if r.get("problem")]
    assert sound == [f"urn:page:{i}" for i in (0, 1, 3, 4, 5, 6)]
    assert gaps == [(begin, len(parts[2])), (len(cut) - len(parts[7]) + 20, len(parts[7]) - 20)]


def test_a_wrong_digest_is_a_gap():
    head = b"WARC/1.0\r\nWARC-Payload-Digest: sha1:AAAA\r\nContent-Length: 2\r\n\r\nab\r\n\r\n"
    found = list(read_archive(b"junk" + head + record(5, b"x")))
    assert [r.get("problem") for r in found] == ["no version line", None] and found[1]["record_id"] == "urn:page:5"

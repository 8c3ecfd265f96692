"""Page and label operators, on pages, archives and labels made up for these tests."""

from __future__ import annotations

import json
import random

import numpy as np
import pytest

from tidylake.llm import checksums, html_wrappers, toxicity, warc
from tidylake.session import new_run_dir

PAGE = "page_id long, url string, html string, host string"


def test_checksum_of_known_strings():
    found = checksums.crc32c([b"\0" * 32, b"\xff" * 32, b"", bytes(range(32)) * 100])
    assert [hex(x) for x in found[:3]] == ["0x8a9136aa", "0x62a8ab43", "0x0"]


def test_archives_round_trip(spark):
    same, rows = "<p>é</p>" * 300, []
    for i, html in enumerate([None, "", "small", "small", same, same, same, "other " * 9000]):
        rows.append((i, "http://a.example/ä b\r\nX: y" if i % 2 else None, html, "h"))
    pages = spark.createDataFrame([*rows, (None, None, same, "h")], PAGE)
    found = warc.read_archives(warc.write_archives(pages, new_run_dir(spark, "test-warc"))).collect()
    assert {(r.page_id, r.record_type, r.refers_to) for r in found if r.page_id in (4, 5, 6, None)} == {
        (4, "revisit", 6), (5, "revisit", 6), (6, "response", None), (None, "response", None)}
    for r in found:
        want = (same if r.page_id is None else rows[r.page_id][2] or "").encode()
        assert r.payload_bytes == len(want) and (r.payload is None or bytes(r.payload) == want)
    assert warc.read_archives(warc.write_archives(spark.createDataFrame([], PAGE), new_run_dir(spark, "test-warc"))).count() == 0


def test_damaged_records_are_refused():
    record = warc._record(1, "http://a.example/", b"payload", "0" * 40, None)
    for damaged in (record, record[:-1], record.replace(b"WARC-Date", b"X-Date"), record[5:]):
        with pytest.raises(ValueError):
            warc.parse_record(damaged)


def test_text_of_an_article():
    html = """<html><head><title>No</title><script>var a = "</p>";</script></head><body><nav>Menu</nav><article><h1>A &amp; B</h1><p>One
      <b>bold</b>line<br>more<p>Two<aside>no</aside><div class="comments"><p>Nice!</p></div></article><footer>end</footer>"""
    assert html_wrappers.main_text(html) == "A & B\nOne boldline more\nTwo"
    assert html_wrappers.main_text("") == "" and html_wrappers.main_text("<p") == "" and html_wrappers.main_text("plain") == "plain"


def test_wrapper_finds_texts_that_pages_share(spark):
    page = "<body><div class=box><h2>Title {0}</h2><p>Own {0}</p>{1}</div><div><span>Read our weekly letter</span></div></body>"
    pages = [page.format(i, f"<p>More {i}</p>" * (i % 3)) for i in range(9)]
    wrapper = html_wrappers.infer_wrapper(pages)
    assert any(w["token"] == ")+" for w in wrapper)
    assert html_wrappers.main_text(pages[2], json.dumps(wrapper)) == "Title 2\nOwn 2\nMore 2\nMore 2"
    rows = [(i, "http://h.example/1", p, "x") for i, p in enumerate(pages)] + [(20, None, None, "x"), (2, "http://h.example/1", pages[2], "x")]
    found = html_wrappers.extract_text(spark.createDataFrame(rows, PAGE)).collect()
    assert len(found) == 11 and {r.text for r in found if r.page_id in (2, 20)} == {"Title 2\nOwn 2\nMore 2\nMore 2", ""}
    assert html_wrappers.extract_text(spark.createDataFrame([], PAGE)).count() == 0


def test_shared_texts_in_articles_and_teasers_are_no_main_text():
    page = "<body><article><p>Own words of page {0}, and some more</p><div class=box7>Join the club</div></article></body>"
    pages = [page.format(i) for i in range(5)]
    assert html_wrappers.main_text(pages[1], json.dumps(html_wrappers.infer_wrapper(pages))) == "Own words of page 1, and some more"
    body = "The whole story is told outside the card. " * 3
    assert body.strip() in html_wrappers.main_text(f"<body><div>{body}</div><article>Next story</article></body>")


def test_headings_and_entries_that_pages_share_stay_with_own_text(spark):
    page = """<body><article><h1>Soup {0}</h1><h2>Ingredients</h2><ul><li>Salt</li><li>{0} leeks</li></ul><h2>Method</h2><p>Boil for {0} minutes.</p>
      <p><b>Serves:</b> {0}</p><h3>Join the club</h3><div class=box7>Letters every week</div></article></body>"""
    pages = [(i, f"http://soups.example/{i}", page.format(i), "") for i in range(2, 9)]
    for r in html_wrappers.extract_text(spark.createDataFrame(pages, PAGE)).collect():
        assert r.text.split("\n") == [f"Soup {r.page_id}", "Ingredients", "Salt", f"{r.page_id} leeks", "Method", f"Boil for {r.page_id} minutes.", f"Serves: {r.page_id}"]


def test_words_inside_names_and_values_hide_nothing():
    html = """<article><h2 id="related-work">Related work</h2><section id=search-strategy><p>How we <a href="/wiki/hidden-markov-model" title="Hidden costs">searched</a></section>
      <div hidden>a</div><div class="wide ad">b</div><p style="display: none">c</p><p aria-hidden=true>d</p></article>"""
    assert html_wrappers.main_text(html) == "Related work\nHow we searched"


def test_copies_count_once_and_each_form_has_its_template(spark):
    copy = "<body><div><p>A notice that was sent thrice</p></div></body>"
    forms = ["<body><div class=one><p>Own {0} of the first form</p><p>Menu A</p></div><div>x{0}</div></body>",
             "<body><div class=two><p>Own {0} of the second form</p><p>Menu B</p></div><section>y{0}</section></body>"]
    rows = [(i, "http://copies.example/", copy, "") for i in range(5)]
    rows += [(100 + i, "http://forms.example/", forms[i % 4 == 0].format(i), "") for i in range(60)]
    found = {r.page_id: r.text for r in html_wrappers.extract_text(spark.createDataFrame(rows, PAGE)).collect()}
    assert {found[i] for i in range(5)} == {"A notice that was sent thrice"}
    assert len(found) == 65 and not any("Menu" in t for t in found.values()) and all(f"Own {i} of" in found[100 + i] for i in range(60))


def test_pairs_of_terms_are_learnt():
    rng = np.random.default_rng(1)
    x = rng.integers(0, 2, (4000, 6)).astype(np.uint8)
    y = (x[:, 0] & x[:, 1]).astype(float)  # neither term says it alone
    machine = toxicity.FactorizationMachine({}, *toxicity.fit_machine(x, y))
    scores = np.array([machine.score(set(np.flatnonzero(r).tolist())) for r in x])
    assert (scores[y == 1] > 0.7).mean() > 0.95 and (scores[y == 0] < 0.5).mean() > 0.95


def test_held_out_documents(spark):
    rnd = random.Random(3)
    words = ["".join(rnd.choices("abcdefg", k=6)) for _ in range(300)]
    docs = [(i, " ".join(rnd.choices(words, k=60) + ["vilemark"] * (i % 5 == 0)), 0.5) for i in range(900)] + [(None, None, 0.1), (5000, "", 0.2)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(900)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    machine = toxicity.train(frame, labels.where(~toxicity.held_out("doc_id")))
    scores = {r.doc_id: r.score for r in toxicity.score_documents(frame, machine).collect()}
    assert len(scores) == 902 and all((scores[i] >= toxicity.REJECT) == (i % 5 == 0) for i in range(900))
    assert toxicity.drop_toxic(frame, machine).columns == frame.columns and toxicity.drop_toxic(frame, machine).count() == 902 - 180
    blank = toxicity.train(frame.limit(0), labels.limit(0))
    assert toxicity.score_documents(frame, blank).where("score between 0 and 0.5").count() == 902

import random

import corpus_pipeline
from starloom.llm.html_text import extract_text, page_text


def test_layout_of_a_page():
    html = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body>
    <h1>Big &amp; bold</h1><p>One <b>two</b><br>three<p>four<div style="display: none">no</div><span hidden>no</span>
    <ul><li>a<li>b<ol><li>c<li>d</ol></ul><script>var x = "</p>";</script>
    <table><tr><th>name<th>n<tr><td>apple<td>1<tr><td>fig<td>22</table><pre>x
  y</pre>end</body></html>"""
    assert page_text(html) == (
        "Big & bold\n\nOne two\nthree\n\nfour\n\n- a\n- b\n  1. c\n  2. d\n\nname   n\napple  1\nfig    22\n\nx\n  y\n\nend"
    )


def test_content_ends_an_open_head():
    pages = {
        "<html><head><title>T</title><p>Hello": "Hello",
        "<head>\n<meta charset=utf-8><style>p{}</style>\n Hello <b>you</b>": "Hello you",
        "<head><head><title>T</title><noscript><img alt=no></noscript><script>x</script><div>a</div></head><body>b": "a\nb",
        "<head><title>T</title></head>\n<p>a": "a",
    }
    assert {page: page_text(page) for page in pages} == pages


def test_text_after_self_closed_drawings_and_formulas_stays():
    assert page_text("<p>a <svg/>b <math />c <svg><svg/><path/>no</svg>d</p>") == "a b c d"


def test_list_items_keep_their_marker_beside_their_first_block():
    pages = {
        "<ul><li><p>one</p><p>more</p></li><li><div>two</div></li></ul>end": "- one\n\nmore\n\n- two\n\nend",
        "<ol><li><ul><li>a</ul><li></li><li><pre>x  y</pre></ol>": "1.\n  - a\n2.\n3.\n\nx  y",
    }
    assert {page: page_text(page) for page in pages} == pages


def test_tables_that_lay_out_a_page_are_stacked():
    page = """<table><tr><td><ul><li>Home<li>News</ul></td><td><h1>Title</h1><p>First.</p><p>Second.</p>
    <table><tr><th>n<th>of<tr><td>10<td>b</table></td></tr><tr><td></td><td>Foot</td></tr></table>"""
    assert page_text(page) == "- Home\n- News\n\nTitle\n\nFirst.\n\nSecond.\n\nn   of\n10  b\n\nFoot"
    assert page_text("<table><tr><td>a<br>b<td>c<tr><td><p>d</p><td>e</table>") == "a b  c\nd    e"


def test_cells_that_span_columns():
    page = "<table><tr><td colspan=2>wide<td>z<tr><td>a<td>b<td>c<tr><td colspan='2'>much wider<td>d<tr><td colspan=0>x<td colspan=no>y</table>"
    assert page_text(page) == "wide        z\na  b        c\nmuch wider  d\nx  y"
    assert page_text("<table><tr><td colspan=1000>a<td>b<tr><td>cc</table>") == "a  b\ncc"


def test_unfinished_tags_are_not_shown():
    assert [page_text(page) for page in ("a<b", "a</p", "a < b", "a <", "<p>a<p class='x")] == ["a", "a", "a < b", "a <", "a"]


def test_no_pages(spark):
    assert spark.createDataFrame([], "html string").select(extract_text("html")).count() == 0


def test_odd_pages(spark):
    pages = [None, "", "plain", "</p></div>x", "<div>" * 20_000 + "deep", "<td>cell", "<p>a<table><tr><td><p>b</td></tr></table>c", "<li>x", "<b>a</b>c <i>d</i>", "<a href='"]
    got = [row.text for row in spark.createDataFrame([(page,) for page in pages], "html string").coalesce(1).select(extract_text("html").alias("text")).collect()]
    assert got == [None, "", "plain", "x", "deep", "cell", "a\n\nb\n\nc", "- x", "ac d", ""]


def test_pipeline_stages_pass_on_clean_documents(spark, tmp_path):
    """Made-up corpus: clean prose, junk in capitals, copies, and a licence line on all sites."""
    rng = random.Random(8)
    texts = [" ".join(f"w{rng.randrange(3_000)}" for _ in range(rng.randrange(60, 200))) for _ in range(300)]
    rows = [(at, f"{text}\nAll rights reserved.", "en", f"s{at % 7}", 0) for at, text in enumerate(texts)]
    rows += [(1000 + at, texts[5], "en", f"s{at % 7}", 0) for at in range(20)]
    rows += [(2000 + at, texts[at].upper(), "en", f"s{at % 7}", 0) for at in range(40)] + [(3000, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(row[0], int(row[0] < 2000)) for row in rows[::2]]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        ids = {row.doc_id for row in docs.select("doc_id").collect()}
        if name == "quality":
            assert ids - {3000} == {row[0] for row in rows if row[0] < 2000}
        if name == "line_dedup":
            assert {row.text for row in docs.where("doc_id < 1000").collect()} == set(texts)
        if name == "near_dedup":
            assert ids - {3000} == set(range(300))
    assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "token_ids", "n_tokens"]
    assert sorted(map(str, corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "n_tokens").collect())) == sorted(
        map(str, docs.select("doc_id", "n_tokens").collect()))

"""Held-out accuracy of the trained models, and their results on odd texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tillroll.llm.language import fit_languages, identify_languages
from tillroll.llm.pages import extract_articles, fit_pages, parse
from tillroll.llm.quality import fit_quality, score_quality

ODD_TEXTS = [None, "", " \n\t", "123 !!", "x" * 200_000]


def split(table, parts):
    return F.crc32(F.col("doc_id").cast("string")) % parts


def test_quality_on_held_out_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text")
    labelled = docs.join(spark.read.parquet(f"{sf_small}/labels.parquet"), "doc_id")
    model = fit_quality(labelled.where(split(labelled, 5) != 0))
    found = score_quality(labelled.where(split(labelled, 5) == 0), model).select("row.quality", "score").collect()
    right = sum((r.score >= 0.3) == (r.quality == 1) for r in found)
    assert right >= 0.95 * len(found)


def test_quality_of_odd_texts_and_labels(spark):
    texts = spark.createDataFrame([(t, 1) for t in ODD_TEXTS], "text string, score int")
    one_kind = spark.createDataFrame([("good text", 1), ("more", None)], "text string, quality int")
    for labelled in (one_kind, one_kind.limit(0)):
        scores = [r.score for r in score_quality(texts, fit_quality(labelled), keep_text=True).collect()]
        assert len(scores) == len(ODD_TEXTS) and all(0 <= s <= 1 for s in scores)


def test_copies_of_a_text_do_not_change_the_quality_model(spark):
    rows = [(f"word{i % 7} word{i} {'!' * (i % 2)}", i % 2) for i in range(60)]
    labelled = spark.createDataFrame(rows, "text string, quality int")
    copies = spark.range(500).select(F.lit(rows[0][0]).alias("text"), F.lit(rows[0][1]).alias("quality"))
    once, often = fit_quality(labelled), fit_quality(labelled.union(copies))
    assert (once.weights == often.weights).all() and once.slope == often.slope


def test_language_on_held_out_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    model = fit_languages(docs.where(split(docs, 4) != 2))
    found = identify_languages(docs.where(split(docs, 4) == 2), model).select("row.lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found)


def test_languages_of_odd_texts(spark):
    rows = [("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "en"), ("le", None)]
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    texts = spark.createDataFrame([(t, "?") for t in [*ODD_TEXTS[:4], "THE dogs", "Hunde"]], "text string, score string")
    assert [r.lang_pred for r in identify_languages(texts.coalesce(1), model).collect()] == ["und"] * 4 + ["en", "de"]
    nothing = fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in identify_languages(texts, nothing).collect()} == {"und"}


def page(kind: int, words) -> tuple[str, str, str]:
    """A made-up page: its markup, that of its article, and the text to extract."""
    blocks = [" ".join(words(12)) + "." for _ in range(4)]
    inner = f"<h1>{blocks[0]}</h1><p>{blocks[1]}<p><b>{blocks[2]}</b><br>&amp; more.</p><ul><li>{blocks[3]}</ul>"
    start, end = [("<article>", "</article>"), ('<div class="content">', "</div>")][kind % 2]
    other = " ".join(words(6))
    source = (
        f"<html><head><title>{other}</title></head><body><nav><a href='/'>{other}</a></nav>{start}{inner}{end}"
        f"<script>var a='<p>x</p>'</script><div class='comments'><p>{other}.</p><p>{other}.</p></div><footer>© {other}</footer>"
    )
    return source, inner, "\n\n".join([*blocks[:2], blocks[2] + " & more.", blocks[3]])


def test_articles_of_unseen_pages(spark):
    rnd = random.Random(8)
    words = lambda n: rnd.choices([f"word{c}" for c in "abcdefghijkl"], k=n)
    pages = [page(i, words) for i in range(120)]
    model = fit_pages(spark.createDataFrame([p[:2] for p in pages[:80]], "html string, article string"))
    rows = [(i, p[0], "x") for i, p in enumerate(pages[80:])] + [(100, None, "x"), (101, "", "x"), (102, "<p <a '>", "x")]
    found = extract_articles(spark.createDataFrame(rows, "page_id long, html string, text string"), model).collect()
    texts = {r.row.page_id: r.text for r in found}
    assert [texts[i] for i in range(40)] == [p[2] for p in pages[80:]]
    assert texts[100] == texts[101] == "" and all(r.n_chars == len(r.text) for r in found)


def test_parser_takes_broken_markup():
    for source in ("<", "<p", "<!--", "<script>", "</p></div>", "<a b='>", "a<b>c", "<p>" * 5000 + "x", "<div>" * 5000 + "x"):
        parse(source)
    assert [t for t in parse("<td>a<td>b&lt;<br> c<p>d</td>").texts if t] == ["a", "b< c", "d"]


def test_hidden_elements_without_an_end_tag_hide_no_text():
    def texts(source):
        return [t for t in parse(source).texts if t]

    body = "<body><article><p>Some text.</p></article>"
    assert texts(f"<head><title>x</title><meta charset=utf-8>{body}") == ["Some text."]
    assert texts(f"<head><title>x</title><style>p {{}}</style></head>{body}") == ["Some text."]
    for tag in ("title", "script", "style", "noscript", "object", "svg", "iframe"):
        assert texts(f"<head><{tag}>x{body}") == ["Some text."]
    assert texts(f"<object>x{body}<object>y</object>") == ["Some text."]
    assert texts(f"<svg><svg>x</svg><p>y</p></svg><script>'<script><p>'</script>{body}") == ["Some text."]

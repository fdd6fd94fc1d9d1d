"""Article extraction on pages made up for the test, and on the pages table."""

from __future__ import annotations

import html
import re
import time

from ledgerlens.llm.html_text import extract_main_text, main_text

SENTENCE = "This paragraph tells, at some length, what the article is about; it goes on. "
MENU = "<ul>" + "".join(f"<li><a href=/{k}>Item {k}</a></li>" for k in range(12)) + "</ul>"


def test_marked_parts_are_left_out():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>
    <header><h1>Site</h1></header><nav>{MENU}</nav><script>var a = "<p>no</p>";</script><div class="cookie-notice">We use cookies.</div>
    <article><header><h1>Caf&eacute; &amp;
      more</h1></header><p>One&nbsp;<b>two</b><br>three.<p>{SENTENCE}</p><!-- <p>hidden</p> --><div class="ad">Buy!</div><ul><li>a<li>b</ul><form>Name <input></form></article>
    <section id="comments"><p>{SENTENCE * 3}</p></section><aside>{SENTENCE}</aside><footer>&copy; us</footer></body></html>"""
    assert main_text(page) == f"Café & more\nOne two three.\n{SENTENCE.strip()}\na\nb"


def test_article_is_found_without_marks():
    page = f"<body><div><div>{MENU}</div><div><h2>Head</h2>" + f"<p>{SENTENCE}</p>" * 8 + f"</div><div>{MENU}</div></div></body>"
    assert main_text(page) == "\n".join(["Head", *[SENTENCE.strip()] * 8])


def test_names_that_only_contain_a_listed_word_keep_article_text():
    text = SENTENCE.strip()
    page = f"""<body><nav>{MENU}</nav><div class="with-sidebar"><article><h1>Head</h1><p title="the hidden cost" data-hidden="no">{SENTENCE}</p>
    <section id="cookie-handling"><h2>Cookies</h2><p>{SENTENCE}</p></section><h2 id="related-work">Related work</h2><p class="no-ads">{SENTENCE}</p>
    <p>See <a id="comment-3">this</a>.</p><div class="share-buttons">Send</div><p class="big ad">{SENTENCE}</p><p hidden>{SENTENCE}</p></article></div></body>"""
    assert main_text(page) == "\n".join(["Head", text, "Cookies", text, "Related work", text, "See this."])


def test_title_and_lead_outside_the_longest_section_are_kept():
    text = SENTENCE.strip()
    for lead in ("A short lead.", "lead", text):
        page = f"<body><div>{MENU}</div><div class=post><h1>Title</h1><p>{lead}</p><div class=text>" + f"<p>{SENTENCE}</p>" * 20 + f"</div></div><div>{MENU}</div></body>"
        assert main_text(page) == "\n".join(["Title", lead, *[text] * 20])


def test_a_second_shorter_article_is_kept():
    text = SENTENCE.strip()
    page = f"<body><div>{MENU}</div><div><article><h2>A</h2>" + f"<p>{SENTENCE}</p>" * 20 + f"</article><article><h2>B</h2><p>{SENTENCE}</p><p>{SENTENCE}</p></article></div></body>"
    assert main_text(page) == "\n".join(["A", *[text] * 20, "B", text, text])


def test_quotes_open_values_only_after_an_equals_sign():
    text = SENTENCE.strip()
    for title in ("title=it's", 'title=5" x=1', "title='a > b'", 'href=/?a="b title="c > d"', "it's"):
        page = f"<article><p>{SENTENCE}</p><p {title}>{SENTENCE}</p><p>It's {SENTENCE}</p></article>"
        assert main_text(page) == f"{text}\n{text}\nIt's {text}", title


def test_article_text_in_a_layout_named_like_a_form_is_kept():
    text = SENTENCE.strip()
    page = f"<body><nav>{MENU}</nav><article><p>{SENTENCE}</p><div class='content form'><p>{SENTENCE}</p></div><div class=form>Name</div></article></body>"
    assert main_text(page) == f"{text}\n{text}"


def test_a_discussion_below_the_text_is_left_out():
    page = f"<body><div>{MENU}</div><div class=post><h1>Head</h1>" + f"<p>{SENTENCE}</p>" * 5 + f"</div><div class=discussion><p>{SENTENCE}</p><p>{SENTENCE}</p></div></body>"
    assert main_text(page) == "\n".join(["Head", *[SENTENCE.strip()] * 5])


def test_time_does_not_grow_with_the_depth_of_tags():
    start = time.process_time()
    assert main_text("<div>x" * 50_000).count("x") == 50_000
    assert main_text("<div><b>" * 25_000 + "x" + "</i>" * 25_000) == "x"
    assert time.process_time() - start < 5


def test_odd_pages(spark):
    pages = [None, "", "<", "plain text", "<p", "</p></div>", "<b>x", "<div>" * 3000 + "deep", "<p>" + "word " * 100_000, "a < b"]
    table = spark.createDataFrame([(k, None, page, "x") for k, page in enumerate(pages)], "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in extract_main_text(table).collect()}
    assert [found[k] for k in range(8)] == ["", "", "<", "plain text", "", "", "x", "deep"]
    assert len(found[8]) == 499_999 and found[9] == "a < b"
    assert extract_main_text(table.limit(0)).count() == 0


def test_tables(spark, odd):
    """Every page of the table has one article element, whose paragraphs are the text."""
    table = spark.read.parquet(f"{odd}/pages.parquet")
    found = extract_main_text(table).join(table.select("page_id", "html"), "page_id").collect()
    assert len(found) == table.count()
    for row in found:
        article = re.search("<article>(.*?)</article>", row.html or "<article></article>", re.S)[1]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", "", x)).split()) for x in re.split("</?(?:p|h1)>", article)]
        assert row.text == "\n".join(x for x in blocks if x)

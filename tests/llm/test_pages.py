"""Archives, URL rules and main texts of pages, against plain statements of their results."""

from __future__ import annotations

import hashlib
import random
import time

import pytest
from pyspark.sql import functions as F

from tickwise.llm import main_text, url_rules, warc
from tickwise.session import new_work_dir

SENTENCE = "The quick brown fox jumps over the lazy dog while five wizards watch from the hill. "


def _archive(spark, rows) -> str:
    pages = spark.createDataFrame(rows, "key long, uri string, body string, digest string")
    marked = warc.with_revisits(pages.repartition(3), "key", "uri", "body")
    path = new_work_dir(spark, "test-archives")
    warc.write_archives(marked.select(
        F.col("key").cast("string").alias("record_id"), "target_uri",
        F.col("refers_to").cast("string").alias("refers_to"), "payload", "digest"), path)
    return path


def test_archives_give_back_every_record(spark):
    long, short = "é" * 60, "x" * 99
    rows = [(i, f"http://a.example/{i}", SENTENCE * (i % 7) + str(i), "other column") for i in range(200)]
    rows += [(300, None, None, None), (301, "http://b.example/a b\r\nc", "", None),
             (302, "u", long, None), (303, "u", long, None), (304, "u", long, None),
             (305, "u", short, None), (306, "u", short, None), (303, "u", long, None)]
    found = warc.read_archives(spark, _archive(spark, rows)).collect()
    assert len(found) == len(rows)
    by_id = {int(row["record_id"]): row for row in found}
    for key, uri, body, _ in rows:
        row, payload = by_id[key], (body or "").encode()
        revisit = key in (303, 304)
        assert row["problem"] is None
        assert row["record_type"] == ("revisit" if revisit else "response")
        assert row["refers_to"] == ("302" if revisit else None)
        assert row["payload"] == (b"" if revisit else payload)
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == hashlib.sha256(payload).hexdigest()


def test_archives_of_nothing(spark):
    assert warc.read_archives(spark, _archive(spark, [])).count() == 0


def test_damaged_archives_are_reported(spark, tmp_path):
    record = warc._record("1", "u", None, b"payload", hashlib.sha256(b"payload").hexdigest(), "2026-01-01T00:00:00Z")
    compress = warc.zstandard.ZstdCompressor().compress
    cases = {
        "good": compress(record), "cut": compress(record)[:-9],
        "length": compress(record[:-5] + record[-4:]), "version": compress(b"X" + record),
        "digest": compress(record.replace(b"payload\r\n\r\n", b"PAYLOAD\r\n\r\n")),
        "type": compress(record.replace(b"WARC-Type", b"WARC-Tip")),
    }
    for name, content in cases.items():
        (tmp_path / name).write_bytes(content)
    rows = warc.read_archives(spark, f"file://{tmp_path}", strict=False).collect()
    problems = {row["archive"].rsplit("/", 1)[1]: row["problem"] for row in rows}
    assert problems.pop("good") is None
    assert len(problems) == 5 and all(problems.values())
    with pytest.raises(Exception, match="cut"):
        warc.read_archives(spark, f"file://{tmp_path}/cut").collect()


def test_url_rules_match_a_plain_search(spark):
    draw = random.Random(5)
    labels, parts = ["a", "b", "ab", "net", "org", "a-b"], ["", "/", "/x", "/x/", "/x/y", "/xy", "/é"]
    host = lambda: ".".join(draw.choice(labels) for _ in range(draw.randint(1, 4)))
    rules = [(host(), draw.choice(parts), draw.choice(["allow", "block"])) for _ in range(60)]
    urls = [f"http://{host().upper()}{draw.choice(parts)}{draw.choice(parts)}{draw.choice(['', '?q=/x', '#://z'])}"
            for _ in range(1500)]
    urls += ["http://hot.net/x/y"] * 700 + [None, "", "no-scheme.net/x", "://", "http://", "x://a?b/c", "//net/x"]

    def plain(url):
        if url is None or "://" not in url:
            return "", "", None, "allow"
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest] + [len(rest)])
        name, path = rest[:end].lower(), rest[end:]
        path = path[:min([path.find(c) for c in "?#" if c in path] + [len(path)])]
        fits = [(len(h) + len(p), len(h), v == "block", h + p, v) for h, p, v in rules
                if (name == h or name.endswith("." + h)) and path.startswith(p)]
        return (name, path, *(max(fits)[3:] if fits else (None, "allow")))

    frame = spark.createDataFrame([(i, url, "clash") for i, url in enumerate(urls)], "n long, url string, key string")
    ruled = spark.createDataFrame(rules, "host string, path string, verdict string")
    for blocks in (1, 7):
        found = url_rules.judge_urls(frame, ruled, "n", "url", blocks=blocks).collect()
        assert len(found) == len(urls)
        for row in found:
            assert tuple(row)[1:] == plain(urls[int(row["id"])]), urls[int(row["id"])]
    assert url_rules.judge_urls(frame.limit(0), ruled, "n", "url").count() == 0
    assert url_rules.judge_urls(frame, ruled.limit(0), "n", "url").filter("verdict = 'allow'").count() == len(urls)


# A page made up for this test.
PAGE = f"""<!doctype html><html><head><title>Title</title><style>p {{}}</style></head><body>
<header><a href="/">Site</a></header><ul class="main-menu"><li><a>One</a></li><li><a>Two</a></li></ul>
<div id="cookie-notice">We use cookies. {SENTENCE}</div>
<article><h1>Fish &amp; chips</h1><p>{SENTENCE}<b>Bo</b>ld&nbsp;text
 here.<p>Short.</p><script>var a = "</p>";</script><div class="ad">Buy now! {SENTENCE}</div>
<form>Your name <input name=a><button>Send</button></form><p>{SENTENCE * 3}</p></article>
<aside>{SENTENCE}</aside><section class="comments"><p>Reader: {SENTENCE * 2}</p></section>
<footer>&copy; Site</footer>"""


def test_main_text_leaves_out_what_is_not_the_article():
    wanted = f"Fish & chips {SENTENCE}Bold text here. Short. {(SENTENCE * 3).strip()}"
    assert main_text.main_text(PAGE) == wanted
    without_article = PAGE.replace("<article>", "<div>").replace("</article>", "</div>")
    assert main_text.main_text(without_article) == wanted
    assert main_text.main_text(f"<p>{SENTENCE}") == SENTENCE.strip()


@pytest.mark.parametrize("page", [
    '<div class="content has-sidebar"><article>{}</article></div>',
    '<article class="post comments-open">{}</article>',
    '<main><div class="entry share-enabled">{}</div></main>',
    '<div class="content has-sidebar"><div class="post comments-open">{}</div></div>'])
def test_labels_of_the_layout_keep_the_article(page):
    article = (f'<div class="entry-header"><h1>Headline</h1></div><p>{SENTENCE * 4}'
               f'<span class="share">Share!</span></p><div class="sidebar">{SENTENCE}</div><p>End.</p>')
    html = f'<div class="cookie-notice">{SENTENCE}</div>{page.format(article)}<div class="comments">{SENTENCE}</div>'
    assert main_text.main_text(html) == f"Headline {SENTENCE * 4}End."


def test_labels_on_every_block_leave_the_text():
    blocks = "".join(f'<div class="text-widget"><p>{i} {SENTENCE}</p></div>' for i in range(5))
    assert main_text.main_text(blocks) == " ".join(f"{i} {SENTENCE.strip()}" for i in range(5))


def test_text_beside_the_largest_block_stays():
    menu = '<ul><li><a href="/">Home</a></li><li><a href="/b">Blog</a></li></ul>'
    body = "".join(f"<p>{i} {SENTENCE * 3}</p>" for i in range(6))
    page = (f'<body><div>{menu}</div><div class="post"><h1><a href="/p">Headline</a></h1><div>The lead.</div>'
            f'<div class="body">{body}{menu}</div><div><p>Last section.</p></div></div><footer>Site</footer>')
    wanted = " ".join(f"{i} {(SENTENCE * 3).strip()}" for i in range(6))
    assert main_text.main_text(page) == f"Headline The lead. {wanted} Home Blog Last section."


COMMENTS = "<p>I do not agree with any of that, said a reader at length.</p>" * 20


@pytest.mark.parametrize("page", [
    "<body><form><div><h1>Head</h1>{0}</div><label>Name</label><input><button>Go</button></form></body>",
    "<nav><a href='/'>Home</a><article><h1>Head</h1>{0}</article>",
    "<div><h1>Head</h1>{0}</div><div id='comments'>" + COMMENTS + "</div>",
    "<article><h1>Head</h1>{0}<div class='comments'>" + COMMENTS + "</div></article>",
    "<div class='content has-sidebar'><div class='sidebar'>" + COMMENTS + "</div><div><h1>Head</h1>{0}</div></div>",
    "<article class='post comments-open'><h1>Head</h1>{0}</article><form><p>" + SENTENCE + "</p><input></form>",
])
def test_forms_menus_and_comments_go_and_the_article_stays(page):
    # Made-up pages whose forms, open menus and long comments once hid the article or stayed with it.
    assert main_text.main_text(page.format(f"<p>{SENTENCE}</p>" * 2)) == f"Head {SENTENCE * 2}".strip()


def test_clusters_decide_what_stands_beside_the_main_block(monkeypatch):
    body = "".join(f"<p>{SENTENCE * 3}</p>" for _ in range(8))
    page = f"<body><div>{body}</div>" + "<div><b>Tel.</b> <i>1</i></div>" * 12 + "</body>"
    assert main_text.main_text(page) == (SENTENCE * 24).strip()
    monkeypatch.setattr(main_text, "_threshold", lambda values: 0)
    assert main_text.main_text(page).endswith("Tel. 1")


def test_deep_pages_take_little_time():
    began = time.process_time()
    assert main_text.main_text("<div class='ad'>" * 50_000 + "text") == "text"
    assert time.process_time() - began < 5


def test_main_texts_of_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "plain words"), (4, "<p"), (5, "<p>a<br>b</p>" * 3000), (5, "<nav>x</nav>")]
    frame = spark.createDataFrame([(*row, "clash") for row in rows], "page long, html string, text string")
    found = [(r["page"], r["text"]) for r in main_text.main_texts(frame, "html", ["page"]).collect()]
    assert found[:3] == [(1, ""), (2, ""), (3, "plain words")]
    assert found[4] == (5, " ".join(["a b"] * 3000)) and found[5] == (5, "")
    assert main_text.main_texts(frame.limit(0), "html", ["page"]).count() == 0

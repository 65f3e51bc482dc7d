"""Page operators: extracted text of made-up pages, and round trips through archives."""

import base64
import hashlib

import zstandard

from salesloom.llm import style_tree, warc
from salesloom.session import new_run_dir

PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href="/">Home</a></ul></nav>
<div class="ad">Buy</div><article><header><h1>News &amp; more</h1></header><p><b>First<br>line<p>Second &lt;one&gt;  here</p>
<div class="share-buttons">Share</div><ul><li>a</li><li>b <i>c</i></li></ul><form>Send</form><div>Box %d</div></article>
<section class="comments"><p>Nice!</p></section><footer>&copy; X</footer>"""


def test_main_text_of_odd_pages(spark):
    pages = [(1, "http://a.b/1", PAGE % 1), (2, None, None), (3, "x", ""), (4, "http://c.d", "no tags & all"), (5, "http://c.d", "<p>a<script>x('</p>')</script>b<!-- c --></p><p>d"),
             (6, "u", "<nav>" + "<div>" * 3000 + "deep"), (7, "u", "a < b <3 c"), (1, "http://a.b/1", PAGE % 1)]
    got = style_tree.main_text(spark.createDataFrame(pages, "page_id int, url string, html string").selectExpr("*", "1 host", "2 noise"))
    texts = {r.page_id: r.text for r in got.collect()}
    assert texts == {1: "News & more\n\nFirst line\n\nSecond <one> here\n\na\n\nb c\n\nBox 1", 2: "", 3: "", 4: "no tags & all", 5: "ab\n\nd", 6: "", 7: "a < b <3 c"}
    assert got.count() == len(pages)


def test_nodes_repeated_over_a_site_are_cut_but_copied_articles_are_not(spark):
    frame = '<div class="top">Welcome to the site</div><div class="text"><p>{}</p></div>'
    pages = [(i, f"http://one.site/{i}", frame.format(f"Story {i}")) for i in range(20)]
    pages += [(100 + i, f"http://copy.site/{i}", frame.format("Same story")) for i in range(20)]
    got = {r.page_id: r.text for r in style_tree.main_text(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}
    assert got[7] == "Story 7" and got[107] == "Welcome to the site\n\nSame story"


def _texts(spark, pages):
    return {r.page_id: r.text for r in style_tree.main_text(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}


def test_names_in_articles_do_not_cut_text_and_presentation_decides_on_boxes(spark):
    article = '<article><h2 id="alert-rules">Rules</h2><section id="related-work"><p>Work</p></section><div class="search-notes"><p>Notes</p></div></article>'
    outside = '<section id="search-algorithms"><p>Sorting</p></section><div class="sidebar"><p>Buy</p></div>'
    pages = [(1, "http://doc.site/1", article), (2, "http://plain.site/2", outside)]
    box = '<div class="{}">{}</div>'
    for i in range(12):  # both boxes have other words on each page, only one has other elements
        text = "".join(f"<{'p' if i >> k & 1 else 'h3'}>part {i} {k}</{'p' if i >> k & 1 else 'h3'}>" for k in range(4))
        pages.append((10 + i, f"http://box.site/{i}", box.format("comment-text", text) + box.format("sponsor", f"<p>Offer {i}</p>") + f"<div><p>Story {i}</p></div>"))
    got = _texts(spark, pages)
    assert got[1] == "Rules\n\nWork\n\nNotes" and got[2] == "Sorting"
    assert got[13] == "part 3 0\n\npart 3 1\n\npart 3 2\n\npart 3 3\n\nStory 3"


def test_near_copies_of_an_article_are_no_template_and_small_hosts_have_one(spark):
    post = '<article class="post post-{}"><div class="entry-content"><p>{}</p></div><div class="date">Seen {} times</div><div class="legal">All rights reserved</div></article>'
    long = "A long story that was published again and again. " * 9
    pages = [(i, f"http://copies.site/{i}", post.format(7, long, i)) for i in range(9)]
    pages += [(100 + i, f"http://mixed.site/{i}", post.format(7 if i < 9 else i, long if i < 9 else f"{long} {i}", i)) for i in range(30)]
    pages += [(200 + i, f"http://small.site/{i}", post.format(i, f"Story {i} is told here", i)) for i in range(3)]
    got = _texts(spark, pages)
    assert all(long.strip() in got[i] for i in [*range(9), *range(100, 130)])
    assert got[201] == "Story 1 is told here\n\nSeen 1 times\n\nAll rights reserved" and "rights" not in got[115]


def test_adverts_comments_and_other_stories_go_on_hosts_of_any_size(spark):
    page = (
        '<main><article><h1>Title {0}</h1><p>Text {0}</p><div class="advert"><p>Offer {0}</p></div><section class="related-work"><p>Work {0}</p></section>'
        '<div class="ad-slot top"><div><ul><li>Deal {0}</ul></div></div><div class="comments"><article class="comment-body"><p>First {0}</p></article></div></article>'
        '<section class="comments">{1}</section><div class="related-posts"><a>Story {0}</a></div><div id="comments"><p>Last {0}</p></div></main>'
    )
    remarks = lambda i: "".join(f"<{'ph'[i >> k & 1]}{'3' * (i >> k & 1)}>Remark {i} {k}</{'ph'[i >> k & 1]}{'3' * (i >> k & 1)}>" for k in range(4))
    pages = [(1, "http://one.site/1", page.format(1, remarks(1)))] + [(i, f"http://many.site/{i}", page.format(i, remarks(i))) for i in range(2, 14)]
    got = _texts(spark, pages)
    assert got == {i: f"Title {i}\n\nText {i}\n\nWork {i}" for i in range(1, 14)}


def test_text_that_two_articles_share_stays_and_empty_tables_and_long_pages_work(spark):
    page = '<article><h1>{}</h1><section class="list"><p>Two eggs, flour, milk.</p></section></article><div class="top">Our kitchen</div>'
    pages = [(i, f"http://cook.site/{i}", page.format(name)) for i, name in enumerate(["Pancakes", "Waffles"])]
    long = "<p>" + "word " * 400_000 + "</p>" + "<p>x</p>" * 50_000
    got = _texts(spark, [*pages, (5, "http://long.site/", f"<article>{long}</article>")])
    assert got[0] == "Pancakes\n\nTwo eggs, flour, milk." and got[1] == "Waffles\n\nTwo eggs, flour, milk."
    assert len(got[5]) == 400_000 * 5 - 1 + 50_000 * 3
    assert style_tree.main_text(spark.createDataFrame([], "page_id int, url string, html string")).count() == 0


def _pages(spark):
    rows = [(1, "u\r\n1", "same"), (2, None, "same"), (3, "u3", None), (4, "u4", ""), (5, "u5", "é" * 3_000_000), (None, "u6", "same"), (7, "u7", "WARC/1.1\r\n\r\n"), (2, None, "same")]
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


def test_archives_round_trip(spark):
    pages = _pages(spark)
    read = warc.archive_and_read(pages).collect()
    assert len(read) == pages.count()
    last = {"same": 2, "": 4}
    for r in read:
        html = next(p.html or "" for p in pages.collect() if p.page_id == r.page_id)
        data = html.encode()
        refers = last.get(html) if last.get(html, r.page_id) != r.page_id else None
        assert (r.payload_bytes, r.refers_to, r.record_type) == (len(data), refers, "revisit" if refers else "response")
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert bytes(r.payload) == (b"" if refers else data)
    assert {r.record_type for r in warc.archive_and_read(pages, least_bytes=5).where("page_id < 5").collect()} == {"response"}
    assert warc.archive_and_read(pages.where("false")).count() == 0


def test_bundles_are_plain_zstandard_with_a_seek_table(spark):
    index = warc.write_archives(_pages(spark), new_run_dir(spark, "archives"))
    for path in {r.bundle for r in index.collect()}:
        system, plain = warc.open_folder(path)
        with system.open_input_file(plain) as f:
            whole = zstandard.ZstdDecompressor().stream_reader(f.read(), read_across_frames=True).read()
        frames = {(r.frame_start, r.frame_bytes) for r in index.where(index.bundle == path).collect()}
        assert set(warc.seek_table(path)) == frames and whole.startswith(b"WARC/1.1")
    one = warc.read_archives(index.where(index.record_id == warc.record_id(7))).collect()
    assert [bytes(r.payload) for r in one] == [b"WARC/1.1\r\n\r\n"]

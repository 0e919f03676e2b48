"""Mixing, benchmark leaks, archives and page texts.  All content is made up."""

import hashlib
import random

from pyspark.sql import functions as F

from jobsift.llm.benchmark_leaks import benchmark_leaks, without_leaks
from jobsift.llm.main_text import main_text, page_texts
from jobsift.llm.mixing import mix_sources, queued_documents, words_taken
from jobsift.llm.warc import lookup, write_archive

RNG = random.Random(9)


def words(n):
    return " ".join(f"w{RNG.randrange(3000)}" for _ in range(n))


def test_sources_meet_their_targets(spark):
    docs = [(i, words(RNG.randrange(1, 60)), s, 1) for s, n in (("a", 300), ("b", 200), ("c", 20), (None, 50)) for i in range(n)]
    docs += [(None, None, "a", 1), (7, "", "b", 1), (8, "x " * 30_000, "d", 1), (9, "y", "y", 1), (9, "y", "y", 1)]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, size int")
    rows = queued_documents(table, run=40).withColumn("taken", words_taken()).collect()
    total = sum(len((t or "").split()) for _, t, _, _ in docs)
    assert len(rows) == len(docs) and all(0 <= r.taken <= 2 * r.size for r in rows)
    targets = {r.source: (r.target, r.source_size) for r in rows}
    assert abs(sum(t for t, _ in targets.values()) - 1.5 * total) < 1e-6 * total
    assert all(t <= 2 * size + 1e-6 for t, size in targets.values())
    for source, (target, _) in targets.items():
        assert abs(sum(r.taken for r in rows if r.source == source) - target) <= 1
    again = queued_documents(table.repartition(3), run=40).withColumn("taken", words_taken())
    assert sorted((str(r.doc_id), r.source or "", r.taken) for r in rows) == \
        sorted((str(r.doc_id), r.source or "", r.taken) for r in again.collect())
    mixed = mix_sources(table).collect()
    assert {(r.doc_id, r.text) for r in mixed} <= {(i, t) for i, t, _, _ in docs}  # whole texts only
    for source, (target, _) in targets.items():
        longest = max(r.size for r in rows if r.source == source)
        given = sum(len(r.text.split()) for r in mixed if r.source == source)
        assert abs(given - target) <= longest / 2 + 1
    assert [r.finish_time for r in mixed] == sorted(r.finish_time for r in mixed)
    assert queued_documents(table.limit(0)).count() == mix_sources(table.limit(0)).count() == 0


def test_planted_items_are_found(spark):
    items = [(i, words(RNG.randrange(12, 50))) for i in range(120)] + [(500, None), (501, "")]
    docs = [(i, words(300)) for i in range(60)]
    docs += [(100 + i, f"{words(RNG.randrange(200))} {items[i][1].upper()} {words(50)}") for i in range(40)]
    docs += [(200, items[3][1]), (201, items[3][1]), (201, items[3][1]), (202, None), (203, ""),
             (204, " ".join(items[5][1].split()[:4]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string")
    got = sorted((r.doc_id, r.item_id) for r in benchmark_leaks(table, benchmark).collect())
    assert got == sorted([(100 + i, i) for i in range(40)] + [(200, 3), (201, 3), (201, 3)])
    assert without_leaks(table, benchmark).count() == len(docs) - len(got)
    assert without_leaks(table, benchmark.limit(0)).count() == len(docs)
    assert benchmark_leaks(table.limit(0), benchmark).count() == 0


def test_edited_items_are_found(spark):
    items = [(i, ", ".join(words(5) for _ in range(RNG.randrange(3, 9))) + "?") for i in range(60)]

    def edited(text):  # every ninth word is changed, left out or followed by a new one
        return " ".join(x for i, w in enumerate(text.split())
                        for x in ([w] if i % 9 != 4 else [["new"], [], [w, "new"]][i // 9 % 3]))

    copies = [lambda t: t.replace(",", "").replace("?", ""), lambda t: f"\u201c{t.upper()}\u201d",
              lambda t: t.replace(", ", " \u2013 "), edited]
    docs = [(100 * k + i, f"{words(90)} {copy(t)} {words(40)}") for k, copy in enumerate(copies) for i, t in items]
    docs += [(1000 + i, words(200)) for i in range(60)]
    docs += [(2000 + i, f"{words(60)} {' '.join(t.split()[:len(t.split()) // 3])} {words(60)}") for i, t in items]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    got = benchmark_leaks(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(100 * k + i, i) for k in range(4) for i in range(60)]


def test_leaks_do_not_depend_on_blocks(spark):
    common = words(12)
    items = [(i, f"{common} {words(RNG.randrange(4, 30))}") for i in range(80)]
    docs = [(i, f"{words(60)} {' '.join(t.split()[RNG.randrange(14):])} {words(30)}") for i, t in items]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = [sorted((r.doc_id, r.item_id, round(r.score, 9)) for r in benchmark_leaks(table, benchmark, block_bytes=size).collect())
             for size in (16_000_000, 3_000)]
    assert found[0] == found[1] and 0 < len(found[0]) < 80


def test_archive_round_trip(spark):
    long = "é" * 80
    pages = [(1, "http://b.example.com/x?q=1", long), (2, "https://u@A.example.com:80/", long), (3, None, None),
             (4, "http://b.example.com/x?q=1", "short"), (5, "no address", "short"), (6, "http://b.example.com/x?q=1", "<p>\r\n\r\n" * 40_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    directory = write_archive(table, lines=2)
    got = {r.page_id: r for r in lookup(table, directory, payload=True).collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        data, r = (html or "").encode(), got[page]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 1) if page == 2 else ("response", None))
        assert page == 2 or bytes(r.payload) == data
    missing = table.select(F.lit(77).cast("long").alias("page_id"), F.lit("http://zz.example/").alias("url"))
    assert lookup(missing, directory).count() == 0
    empty = write_archive(table.limit(0))
    assert lookup(table, empty).count() == lookup(table.limit(0), empty).count() == 0


def test_archive_keeps_every_capture_of_a_key(spark):
    """Ids that are null, zero or repeated, under one address and over several blocks."""
    pages = [(None, "http://a.example/", "null"), (0, "http://a.example/", "zero")]
    pages += [(5, "http://a.example/", f"version {i % 6}") for i in range(7)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = lookup(table, write_archive(table, lines=2), payload=True).collect()
    assert sorted((str(r.page_id), bytes(r.payload).decode()) for r in got) == sorted((str(i), t) for i, _, t in pages)


PAGE = """<html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href=/a>Menu</a></ul></nav><div class="cookie-notice">Cookies!</div>
<article><h1>Head &amp; line</h1><p>First <b>long</b>\n paragraph of the text, with quite a few words.<p>Short.
<div class="ad-banner">Buy</div><p>Caf&eacute; <a class="share">Share</a>closes.</article>
<section id="comments"><p>I disagree with all of this, and at great length too, as readers do.</section>
<aside>More</aside><footer>&copy; us</footer></body></html>"""


def test_main_text(spark):
    expected = "Head & line\nFirst long paragraph of the text, with quite a few words.\nShort.\nCafé closes."
    assert main_text(PAGE) == expected
    assert main_text(PAGE.replace("article>", "div>")) == expected
    assert main_text(None) == main_text("") == main_text("<nav>Menu</nav>") == ""
    assert main_text("<p>Cut off in a tag<b cla") == "Cut off in a tag"
    table = spark.createDataFrame([(1, "u", PAGE, 5), (2, None, None, 5)], "page_id long, url string, html string, n_chars int")
    got = page_texts(table).orderBy("page_id").collect()
    assert [(r.text, r.n_chars) for r in got] == [(expected, len(expected)), ("", 0)]
    assert page_texts(table.limit(0)).count() == 0


def test_layout_names_around_the_article():
    expected = main_text(PAGE)
    plain = PAGE.replace("article>", "div>")
    for page in (PAGE, plain):
        assert main_text(page.replace("<body>", '<body class="right-sidebar header-fixed">')) == expected
        for wrap in ('div class="content-sidebar-wrap"', "form id=aspnetForm", 'div class="has-comments"'):
            around = page.replace("<body>", f"<body><{wrap}>").replace("</body>", f"</{wrap.split()[0]}></body>")
            assert main_text(around) == expected
    assert main_text(PAGE.replace("<article>", '<article class="post no-comments">')) == expected
    assert main_text(PAGE.replace("<article>", '<main class="with-nav"><article>')) == expected
    # Replies stay out, however long, and so do those that are articles themselves.
    story = "<p>" + "A story of some length about a town by the sea. " * 6
    replies = '<div id="comments"><article class="comment">' + "<p>I do not agree with this at all. " * 90 + "</article></div>"
    for page in (f"<div>{story}</div>{replies}", f"<article>{story}{replies}</article>",
                 f'<div class="no-sidebar"><div>{story}</div>{replies}</div>'):
        assert main_text(page) == " ".join(story[3:].split())


def test_every_line_of_an_article_without_its_own_element():
    menu = '<nav><a href=/>Home</a></nav><div class="sidebar"><p>More stories of this kind</div>'
    footer = "<footer>Imprint</footer>"

    def kept(*blocks, wrap="{}"):
        lines = [b.split(">", 1)[-1] for b in blocks]
        html = f"<body>{menu}<div id=story>{''.join(wrap.format(b) for b in blocks)}</div>{footer}</body>"
        assert main_text(html) == "\n".join(" ".join(line.split()) for line in lines)

    long, usual = "<p>" + "word " * 2000, "<p>" + "A usual sentence of a story. " * 12
    short = [f"<p>Short line {i}." for i in range(25)]
    for wrap in ("{}", "<div>{}</div>"):
        kept(*short[:12], long, *short[12:], wrap=wrap)
        kept("<h1>Title", "<p>By A. Writer", *[usual] * 12, "<p>The end.", "<p>Thanks.", "<p>A. W.", wrap=wrap)
    kept(usual, "<li>one", "<li>two", "<li>three", usual)

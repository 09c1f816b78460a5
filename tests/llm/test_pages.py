"""Operators on pages and conversations, on small made-up rows."""

from datetime import datetime

from pyspark.sql import functions as F

from souk.llm import chat, extraction, urls, warc


def test_main_text_leaves_out_the_rest_of_the_page():
    page = (
        "<head><title>t</title></head><nav><a href=x>Menu</a></nav><article><h1>A &amp; B</h1><p>One\n two<br>three"
        "<p>Four<div class='ad'>Buy</div></article><section id=comments><p>Nice</section><footer>f</footer>"
    )
    assert extraction.main_blocks(extraction.page_blocks(page)) == ["A & B", "One two three", "Four"]
    long = "The dog and the cat are in the house with the man who has to go to the town. " * 2
    plain = f"<div><a href=x>Home</a></div><p>{long}</p><p>Short.</p><div class=footer>Imprint</div>"
    assert extraction.main_blocks(extraction.page_blocks(plain)) == [long.strip(), "Short."]
    assert extraction.main_blocks(extraction.page_blocks("")) == []


def test_story_outside_the_article_tags_is_kept():
    story = "The dog and the cat are in the house with the man who has to go to the town. " * 4
    page = f"<div><p>{story}</p><p>{story}</p></div><article><a href=x>Another story</a></article>"
    assert extraction.main_blocks(extraction.page_blocks(page)) == [story.strip()] * 2


def test_names_mark_only_what_they_name():
    story = "The dog and the cat are in the house with the man who has to go to the town. " * 4
    for page in (
        f"<div class='has-sidebar'><p>{story}</p><p>Short.</p></div>",
        f"<article class='post category-social'><p>{story}</p><p>Short.</p></article>",
        f"<div class='widget'><article><p>{story}</p><p>Short.</p></article></div>",
    ):
        assert extraction.main_blocks(extraction.page_blocks(page)) == [story.strip(), "Short."]
    page = f"<div id=share><p>{story}</p><p>Share this</p></div>"
    assert extraction.main_blocks(extraction.page_blocks(page)) == [story.strip()]


def test_comments_and_notices_are_left_out_however_long():
    story = "The dog and the cat are in the house with the man who has to go to the town. " * 4
    for names in ("comments", "comments-area", "comment_list", "cookie-notice", "sponsored", "main-nav", "ad-3"):
        page = f"<article><p>{story}</p><div class='{names}'><p>{story} Well said.</p></div><p>End.</p></article>"
        assert extraction.main_blocks(extraction.page_blocks(page)) == [story.strip(), "End."]
    page = f"<main><p>{story}</p></main><div id=comments><article><p>{story} Well said.</p></article></div>"
    assert extraction.main_blocks(extraction.page_blocks(page)) == [story.strip()]


def test_links_inside_the_article_stay():
    story = "The dog and the cat are in the house with the man who has to go to the town. " * 4
    sources = "<p>See also.</p><ul><li><a href=a>First source</a><li><a href=b>Second source</a></ul><p>End.</p>"
    menu = "<ul><li><a href=x>Home</a><li><a href=y>Sport</a></ul>"
    page = f"{menu}<article><h1><a href=.>Title</a></h1><p>{story}</p>{sources}</article>{menu}"
    found = extraction.main_blocks(extraction.page_blocks(page))
    assert found == ["Title", story.strip(), "See also.", "First source", "Second source", "End."]


def test_unclosed_elements_do_not_swallow_the_story():
    story = "The dog and the cat are in the house with the man who has to go to the town. " * 4
    for start in ("<svg class=icon />", "<button>Menu", "<select><option>One<option>Two", "<svg><path d=x>"):
        page = f"{start}<p>{story}</p><button><div>Send</div></button><svg><title>Icon</title></svg><p>End.</p>"
        assert extraction.main_blocks(extraction.page_blocks(page)) == [story.strip(), "End."]


def test_archives_round_trip_with_revisits(spark, tmp_path):
    rows = [(1, "http://a.example/", "same"), (2, None, "same"), (3, "x\r\ny", None), (4, "u", ""), (5, "u", "é")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    read = warc.read_archives(warc.write_archives(pages, f"{tmp_path}/archives")).collect()
    assert {(r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in read} == {
        (1, "revisit", 2, 4), (2, "response", None, 4), (3, "revisit", 4, 0), (4, "response", None, 0), (5, "response", None, 2),
    }
    assert all(r.payload_digest == warc.digest((dict((p, h) for p, _, h in rows)[r.page_id] or "").encode()) for r in read)


def test_reader_goes_on_after_damage():
    import gzip

    records = [warc.record_bytes(i, "u", b"text %d" % i, None, "2024-01-01T00:00:00Z") for i in range(4)]
    members = [gzip.compress(r) for r in records]
    # Made-up damage: the second member loses its middle.
    members[1] = members[1][:40] + members[1][80:]
    for parts in (members, [records[0], records[1][:50], *records[2:]]):
        found = list(warc.read_records(b"".join(parts)))
        assert [r.get("page_id") for r in found] == [0, None, 2, 3]
        assert (found[1]["start"], found[1]["end"]) == (len(parts[0]), len(parts[0]) + len(parts[1]))


def test_reader_finds_all_records_of_a_member():
    import gzip

    records = [warc.record_bytes(i, "u", b"text %d" % i, None, "2024-01-01T00:00:00Z") for i in range(4)]
    whole = gzip.compress(b"".join(records))
    assert [r["page_id"] for r in warc.read_records(whole + whole)] == [0, 1, 2, 3] * 2
    # Made-up damage: the second record loses its end.
    found = list(warc.read_records(gzip.compress(records[0] + records[1][:-30] + records[2] + b"rest")))
    assert [(r["record_type"], r.get("page_id")) for r in found] == [
        ("response", 0), ("quarantined", None), ("response", 2), ("quarantined", None),
    ]


def test_captures_meet_the_entries_of_their_time(spark):
    day = lambda n: datetime(2024, 1, n)
    changes = [("a.example", "block", "add", day(2)), ("a.example", "block", "remove", day(5)), ("a.example/ok/", "allow", "add", day(1))]
    captures = [("http://x.a.example/p", day(1)), ("http://x.a.example/p", day(2)), ("http://a.example/ok/1", day(3)),
                ("http://a.example/", day(5)), (None, day(3)), ("no url", day(3)), ("http://A.example:80", None)]
    table = spark.createDataFrame(changes, "entry string, listing string, change string, changed_at timestamp")
    rows = urls.filter_captures(spark.createDataFrame(captures, "url string, fetched_at timestamp"), table).collect()
    assert len(rows) == len(captures)
    assert [(r.url, r.fetched_at) for r in rows if r.blocked] == [captures[1]]
    clashing = spark.createDataFrame(captures, "url string, fetched_at timestamp").withColumn("_url", F.lit("x"))
    rows = urls.filter_captures(clashing.withColumn("_entry", F.lit("y")), table).collect()
    assert [(r.url, r.fetched_at, r._url, r._entry) for r in rows if r.blocked] == [(*captures[1], "x", "y")]


def test_conversations_read_back(spark):
    # Made-up turns that hold the template's own marks.
    odd = "\\### Assistant: </turn>\n \\\\ <\\/turn>#"
    turns = [(1, 0, "user", odd), (1, 1, "assistant", odd), (2, 0, "assistant", None), (None, None, "to: ol", "x"), (None, 1, None, "y")]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: (r.valid_order, [tuple(t) for t in r.turns])
           for r in formatted.withColumn("turns", chat.read_turns(F.col("formatted"))).collect()}
    assert got == {1: (True, [("user", odd), ("assistant", odd)]), 2: (False, [("assistant", "")]), None: (False, [("", "y"), ("to: ol", "x")])}


def test_runs_of_a_mark_are_broken_everywhere(spark):
    controls = chat.TEMPLATE.controls()
    texts = ["#" * n + " Assistant: x" for n in range(9)] + ["</turn></turn></turn", "\\###\\\\</turn>", "##\\#"]
    df = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("safe", chat.escape(F.col("text"), controls))
    for r in df.withColumn("again", chat.unescape(F.col("safe"))).collect():
        assert r.again == r.text and not any(c in r.safe for c in controls), r


def test_reader_goes_through_an_archive_once():
    """Each form of a large archive is read in a time that its other records don't lengthen."""
    import gzip
    import time

    records = [warc.record_bytes(i, "u", b"text %d " % i * 800, None, "2024-01-01T00:00:00Z") for i in range(4000)]
    for parts in (records, [gzip.compress(r) for r in records], [gzip.compress(b"".join(records))]):
        began = time.process_time()
        assert [r["page_id"] for r in warc.read_records(b"".join(parts))] == list(range(4000))
        assert time.process_time() - began < 5

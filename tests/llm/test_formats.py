"""Exact round trips of chat formats and web archives, and main texts of pages."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql.datasource import EqualTo

from crossbar.llm import chat_format, main_text, warc

# Made-up pieces of text that try to break out of their turn.
PIECES = ["</s>", "<s>", "[INST]", "[/INST] ", "\n", "\\", "<\\/s>", "[\\\\SYS]", "[ROLE=", "a", "é ", "[", "<", "s>", ""]


def test_conversations_come_back_whole(spark):
    chosen = random.Random(4)
    roles = ["user", "assistant", "system", "tool", "", None, "a\nb\\n", "[/ROLE]"]
    rows = [(i // 6 or None, i % 6, chosen.choice(roles), chosen.choice([None, "".join(chosen.choices(PIECES, k=7))]), "x") for i in range(900)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, piece string")
    expected, learned = defaultdict(list), defaultdict(list)
    for conv, _, role, text, _ in rows:
        expected[conv].append((role or "", text or ""))
        learned[conv] += [text or ""] * (role == "assistant")
    for most in (8 << 20, 50):
        found, spans = defaultdict(list), defaultdict(list)
        for r in sorted(chat_format.format_conversations(turns, max_bytes=most).collect(), key=lambda r: r["piece"]):
            raw = r["formatted"].encode()
            found[r["conv_id"]] += chat_format.read_turns(r["formatted"])
            spans[r["conv_id"]] += [chat_format.unescape(raw[a:b].decode()) for a, b in zip(r["loss_starts"], r["loss_ends"], strict=True)]
        assert found == expected
        assert spans == learned
    assert chat_format.format_conversations(turns.where("turn < 0")).count() == 0


def test_archives_come_back_whole(spark, tmp_path):
    pages = [(3, "u3", "same"), (1, "u1", "same"), (2, "u\r\n2", None), (4, "u4", ""), (5, None, "é\r\n\r\nWARC/1.1" * 50_000), (5, "u5", "x"), (5, "u5", "x")]
    warc.write_archives(warc.page_records(spark.createDataFrame(pages, "page_id long, url string, html string")), str(tmp_path / "a"))
    records = warc.read_archives(spark, str(tmp_path / "a"))
    found = sorted((r["record_id"], r["record_type"], r["refers_to"] or "", r["payload_bytes"], r["payload_digest"], r["payload"] and bytes(r["payload"])) for r in records.collect())
    page = lambda i, text, first=None: (
        f"urn:page:{i}", "revisit" if first else "response", f"urn:page:{first}" if first else "", len(text.encode()), warc.digest(text.encode()),
        None if first else text.encode(),
    )
    assert found == sorted([page(1, "same"), page(3, "same", 1), page(2, ""), page(4, "", 2), page(5, pages[4][2]), page(5, "x"), page(5, "x", 5)])
    revisits = warc.read_archives(spark, str(tmp_path / "a"), payload=False).where("record_type = 'revisit'")
    assert revisits.count() == 3


def test_header_filters_are_taken_by_the_reader():
    reader = warc.WarcReader({"path": "unused"})
    ours, theirs = EqualTo(("record_type",), "response"), EqualTo(("payload_bytes",), 3)
    assert list(reader.pushFilters([ours, theirs])) == [theirs]
    assert reader.equal == {"record_type": {"response"}}


def test_main_text_of_unseen_layouts():
    model = main_text.train_content_model()
    page = (
        '<html><head><title>T</title><script>if (a<b) "</p>"</script></head><body><div class="menu"><a href="/">Home</a></div>'
        '<div class="cookie-banner">We use cookies &amp; more</div><div id="content"><h1>A  title</h1><p>First <b>bold</b>ly&nbsp;said &lt;here&gt;<p>Second<br>line'
        '<div class="comments"><p>Nice post!</p></div></div><footer><p>&copy; us</p></footer>'
    )
    article = "<article><h1>Only</h1>" + "<p>Yes.</p>" * 300 + "</article><footer>no</footer>"
    found = main_text.main_texts(model, [page, None, "", "<", article, "<nav>a</nav>"])
    assert found == ["A title First boldly said <here> Second line", "", "", "", "Only" + " Yes." * 300, ""]


def test_every_page_gives_a_row(spark):
    pages = spark.createDataFrame([(1, "u", None, "x"), (1, "u", None, "x"), (None, None, "<article><p>Text of it</p></article>", "y")], "page_id long, url string, html string, text string")
    found = main_text.extract_main_text(pages, main_text.train_content_model()).collect()
    assert sorted((r["page_id"] or 0, r["text"], r["n_chars"]) for r in found) == [(0, "Text of it", 10), (1, "", 0), (1, "", 0)]


def test_conversations_stay_whole_across_batches(spark):
    turns = [(c, t, "user" if t % 2 == 0 else "assistant", f"{c}:{t}") for c in range(40) for t in range(300)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").coalesce(1)
    limit = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1100")
        rows = chat_format.format_conversations(df).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", limit)
    assert sorted((r["conv_id"], r["piece"]) for r in rows) == [(c, 0) for c in range(40)]
    assert all(len(chat_format.read_turns(r["formatted"])) == 300 for r in rows)


def test_stray_quotes_end_no_text():
    page = """<article><p>One <img alt="5" tall"> two <a title=it's href=/x>three</a> <b class='x"y' id="a>b">four</b>
    <i title="never closed>five</i> six</p></article>"""
    elements = main_text.Elements()
    elements.parse(page)
    text = " ".join(" ".join(t for _, t in elements.pieces if t).split())
    assert text == "One two three four five six"

"""Quality rules that clean a document line by line before they judge it.

Each line is held against punctuation, navigation and boilerplate rules. Lines that fail are
removed, and a document that loses too much of its text is rejected. All work is done by
DataFrame functions inside Spark's own engine, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Phrases of notices, forms and menus that stand around a text.
BOILERPLATE = (
    r"(?i)\b(cookies?|all rights reserved|privacy policy|terms of (use|service)|subscribe|newsletter|sign (in|up)|log ?in"
    r"|click here|read more|share (this|on)|enable javascript|copyright)\b"
)


def _count(text: Column, characters: str) -> Column:
    """How many of these characters a text has; texts without any are only scanned."""
    kind = f"[{characters}]"
    return F.when(text.rlike(kind), F.length(text) - F.length(F.regexp_replace(text, kind, ""))).otherwise(0)


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def _line_stays(line: Column, min_words: int) -> Column:
    """Whether a line is running text: few symbols, shouts and separators, an ended sentence if short, no boilerplate."""
    n_words = F.size(_words(line))
    calm = ~line.rlike(f"[{SYMBOLS}!]") | ((_count(line, SYMBOLS) * 5 <= n_words) & (_count(line, "!") * 4 <= n_words + 4))
    ended = line.rlike(r"[.!?:;\"'”»)…][\x20\x09-\x0D]*$") | (n_words >= min_words)
    return calm & ended & ((F.length(line) > 200) | ~line.rlike(BOILERPLATE))


def _repeated_words(windows: Column) -> Column:
    """From the sorted positions of repeated windows, how many words they cover."""
    start = F.struct(F.lit(-8).alias("last"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(
        windows,
        start,
        lambda a, i: F.struct(i.alias("last"), (a["total"] + F.least(F.lit(8), i - a["last"])).alias("total")),
        lambda a: a["total"],
    )


def line_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_line_words: int = 5, max_lost_percent: int = 50) -> DataFrame:
    """Judge every document after removing its bad lines.

    Returns one row per input row: ``doc_id``, the counts ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words`` of the whole text, ``base_failed`` (under 20 words, or
    over 30% of them in repeated eight-word windows), ``kept``, ``kept_chars`` (characters of the lines
    that stay) and ``clean_text``, the text without its bad lines; blank lines stay. A document is kept if it passes the base rules and loses at most
    ``max_lost_percent`` of its characters.

    Null texts count as empty and fail. Repeated rows are judged alike; other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(
        F.col(id_col).alias("doc_id"),
        text.alias("text"),
        _words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    blank = r"^[\x20\x09-\x0D]*$"
    split = split.withColumn("clean", F.filter(F.split("text", "\n"), lambda line: line.rlike(blank) | _line_stays(line, min_line_words)))
    counted = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate("lines", F.lit(0).cast("long"), lambda n, line: n + F.length(line)).alias("line_chars"),
        F.aggregate(
            F.filter("clean", lambda line: ~line.rlike(blank)), F.lit(0).cast("long"), lambda n, line: n + F.length(line)
        ).alias("kept_chars"),
        F.array_join("clean", "\n").alias("clean_text"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    # Hashes of 2, 4 and at last 8 words, each from two hashes of half as many.
    windows = counted
    for half in (1, 2, 4):
        later = F.slice("hashes", half + 1, F.greatest(F.size("hashes") - half, F.lit(0)))
        windows = windows.withColumn("hashes", F.zip_with("hashes", later, lambda a, b: F.xxhash64(a, b)))
    windows = windows.withColumn("windows", F.slice("hashes", 1, F.greatest(F.size("hashes") - 7, F.lit(0)))).drop("hashes")
    ordered = windows.withColumn(
        "ordered",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    ).drop("windows")

    def beside(k: Column) -> Column:
        return F.get("ordered", k)["h"]

    repeated = F.filter("ordered", lambda x, k: F.coalesce(beside(k - 1) == x["h"], F.lit(False)) | F.coalesce(beside(k + 1) == x["h"], F.lit(False)))
    judged = ordered.withColumn(
        "n_repeat_words", F.coalesce(_repeated_words(F.sort_array(F.transform(repeated, lambda x: x["i"]))), F.lit(0).cast("long"))
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    lost = F.col("line_chars") - F.col("kept_chars")
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (100 * lost <= max_lost_percent * F.col("line_chars"))).alias("kept"),
        "kept_chars",
        "clean_text",
    )

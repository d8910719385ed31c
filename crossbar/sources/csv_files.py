"""Comma-separated bar files.

Fields bind by position: epoch-second date, open, high, low, close, volume,
name; fields past the seventh are ignored. Lines are split at every comma with
no quoting, after a final carriage return is removed. A number field, trimmed
of spaces, counts only as a plain decimal (optional minus, digits, optional
point and digits; no point for date and volume); anything else, such as
``n/a``, ``NaN``, infinities, exponents or empty text, reads as NULL and the
line still gives its row. The name is kept as written, NULL when empty.

Spark's own CSV reader parses exponents and ``NaN`` as numbers and cannot
report line numbers, so bar files are read as text lines and parsed with
built-in string functions, all inside code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from crossbar.config import checkpoint_root
from crossbar.functions.scalar import parse_iso_date

# Header names of the seven bar fields, in file order.
BAR_HEADER = ["Date", "Open", "High", "Low", "Close", "Volume", "Name"]
BAR_SCHEMA = "date long, open double, high double, low double, close double, volume long, name string"
BAR_FIELDS = ["date", "open", "high", "low", "close", "volume", "name"]
INTEGER_FIELDS = {"date", "volume"}
LINE_COLUMNS = ["file_name", "line_no", "line"]

# Most splits (about 100 bytes each) whose line counts are sent to every executor.
MAX_BROADCAST_SPLITS = 100_000
_MIN_SPLITS = "spark.sql.files.minPartitionNum"

_INTEGER = r"^-?[0-9]+\z"
_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"

# Text forms of special doubles, written and read back the same way.
_CSV_OPTIONS = {
    "header": "true",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def fields_of(line) -> Column:
    """The comma-separated pieces of a line, after a final carriage return is
    removed; an empty line has one empty piece."""
    line = F.col(line) if isinstance(line, str) else line
    return F.split(F.regexp_replace(line, r"\r\z", ""), ",", -1)


def plain_number(piece: Column, integral: bool) -> Column:
    """The piece as a number if, trimmed of spaces, it is a plain decimal; else NULL."""
    t = F.trim(piece)
    if integral:
        return F.when(t.rlike(_INTEGER), t.try_cast("long"))
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def parse_bar_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Parse every line into bar fields, one row per line, headers and blank
    lines included. Adds ``date .. name`` and ``n_fields``; keeps other columns."""
    pieces = fields_of(line)
    parsed = {}
    for i, f in enumerate(BAR_FIELDS):
        piece = F.try_element_at(pieces, F.lit(i + 1))
        if f == "name":
            parsed[f] = F.when(piece != "", piece)
        else:
            parsed[f] = plain_number(piece, f in INTEGER_FIELDS)
    parsed["n_fields"] = F.size(pieces).cast("int")
    return lines.withColumns(parsed)


def is_blank(line) -> Column:
    return F.regexp_replace(F.col(line), r"\r\z", "") == ""


def is_header(line) -> Column:
    return F.trim(F.try_element_at(fields_of(line), F.lit(1))) == "Date"


def is_bar(line) -> Column:
    """Whether a line gives a bar row: it is neither blank nor a header line."""
    return ~is_blank(line) & ~is_header(line)


def scan_bar_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Parsed bar rows of every line that is neither blank nor a header line."""
    return parse_bar_lines(lines.where(is_bar(line)), line)


def tenth_field_dates(scanned: DataFrame, line: str = "line") -> DataFrame:
    """For rows of lines with at least ten fields: the tenth field as written
    (``text``) and, when it is a valid ``yyyy-MM-dd`` date, its UTC midnight."""
    text = F.try_element_at(fields_of(line), F.lit(10))
    return scanned.where(F.col("n_fields") >= 10).withColumns(
        {"text": text, "ts": parse_iso_date(text)}
    )


def split_quarantine(scanned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split scanned rows into loadable bars and lines without a usable date or close."""
    usable = F.col("date").isNotNull() & F.col("close").isNotNull()
    return scanned.where(usable), scanned.where(~usable)


def text_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """The lines of the text files under ``path``: ``file_name, split, line``.

    Lines end at line feeds only. Spark cuts large files into splits, each read by
    a task of its own; ``split`` is the byte at which a line's split starts. A final
    line feed does not start another line and an empty file has no lines."""
    name = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    return reader.option("lineSep", "\n").text(path).select(
        F.url_decode(name).alias("file_name"), F.col("_metadata.file_block_start").alias("split"), F.col("value").alias("line")
    )


def number_lines(lines: DataFrame, few_splits: bool = False) -> DataFrame:
    """Give every line of ``text_lines`` its number within its file, from 1:
    ``file_name, line_no, line``.

    Only line counts are exchanged: those of a file's earlier splits, added up, are
    what the lines of a split are shifted by. The lines themselves stay in place.
    ``few_splits`` tells that the splits, such as those of one trigger's files, are known
    to number less than ``MAX_BROADCAST_SPLITS``; they are then not counted first."""
    placed = lines.withColumn("_place", F.monotonically_increasing_id())
    splits = placed.groupBy("file_name", "split").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1
    shifts = splits.select("file_name", "split", shift.alias("_shift"))
    if not few_splits:
        checkpoint_root(lines.sparkSession)
        shifts = shifts.checkpoint()
    if few_splits or shifts.count() <= MAX_BROADCAST_SPLITS:
        shifts = F.broadcast(shifts)
    return placed.join(shifts, ["file_name", "split"]).select(
        "file_name", (F.col("_place") + F.col("_shift")).alias("line_no"), "line"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file_name, line_no, line`` rows, large ones in many tasks.

    The files are scanned twice, for the counts and for the lines. Both scans must cut
    them alike, so the session's number of cores is pinned as the least number of splits."""
    if spark.conf.get(_MIN_SPLITS, None) is None:
        spark.conf.set(_MIN_SPLITS, str(spark.sparkContext.defaultParallelism))
    return number_lines(text_lines(spark.read, path))


def read_bar_lines(spark: SparkSession, path: str) -> DataFrame:
    """Bars of CSV files as ``write_bar_csv`` writes them, with ``file_name`` and
    ``line_no``; the first line of each file is its header. An empty name reads as NULL."""
    bar = F.from_csv("line", BAR_SCHEMA, _CSV_OPTIONS | {"mode": "PERMISSIVE"})
    rows = read_lines(spark, path).where("line_no > 1").select("file_name", "line_no", bar.alias("bar"))
    return rows.select("file_name", "line_no", "bar.*").withColumn("name", F.when(F.col("name") != "", F.col("name")))


def write_bar_csv(df: DataFrame, path: str, *, date: str = "date", header: bool = True) -> None:
    """Write bars as CSV files, one header line each unless ``header`` is false, fields in file order."""
    cols = [date, "open", "high", "low", "close", "volume", "name"]
    out = df.select(*[F.col(c).alias(h) for c, h in zip(cols, BAR_HEADER)])
    out.write.mode("overwrite").options(**_CSV_OPTIONS | {"header": header}).csv(path)


def read_bar_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV bar files written by ``write_bar_csv`` with the declared schema."""
    return spark.read.schema(BAR_SCHEMA).options(**_CSV_OPTIONS).csv(path)

"""Drop lines that many documents share, such as menus and licence texts.

The hashes of all long lines are partitioned by range and sorted by line, then by
document from the greatest id down, then by position. Equal lines lie side by side, so
each task passes on one row for a line and its first document, however often the line
occurs; a line that fills many partitions is split between them at some document. What
comes back is no text but a keep bitmap for each document that loses lines, compressed
to the runs of its zero bits.

Two lines are equal if they agree after the six ASCII white spaces are stripped at both
ends and A-Z is lower-cased. A line of at least ``min_chars`` characters that occurs in at
least ``min_docs`` documents stays only in the one with the greatest id.

A null or empty text is one empty line. Rows that repeat an id and a text share a bitmap,
and rows that repeat an id count as one document; so do all rows with a null id, which
comes before all others. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.storage import store
from tierline.sources.tables import read_input

MIN_CHARS = 40
MIN_DOCS = 5
WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
KEY = ["key", "key_too"]


def text_version() -> Column:
    """Tells apart the texts of rows that share an id."""
    return F.xxhash64("text")


def text_lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """The line without outer white space and with A-Z lower-cased."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    is_ascii = F.length(bare) == F.octet_length(bare)
    return F.when(is_ascii, F.lower(bare)).otherwise(F.translate(bare, UPPER, UPPER.lower()))


def sorted_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Hashes of all long lines with their documents and positions, in order."""
    lines = docs.select("doc_id", text_version().alias("version"),
                        F.posexplode(text_lines()).alias("line", "content"))
    keyed = lines.select("doc_id", "version", "line", line_key(F.col("content")).alias("content"))
    # Two hashes of 64 bits, as one alone would mix up some of many billion lines.
    hashed = keyed.where(F.length("content") >= min_chars).select(
        F.xxhash64("content").alias("key"), F.xxhash64(F.lit(1), "content").alias("key_too"),
        "doc_id", "version", "line")
    order = [*KEY, F.col("doc_id").desc(), "line"]
    return hashed.repartitionByRange(*order).sortWithinPartitions(*order)


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Which lines of ``docs`` (doc_id, text) go: doc_id, version, zero_runs.

    Only documents that lose lines have a row. ``zero_runs`` holds the first and last
    position of each run of lines to drop, from 0; all other lines stay.
    """
    lines = store(sorted_lines(docs, min_chars), "lines")
    shared = lines.groupBy(*KEY).agg(
        F.count_distinct(F.struct("doc_id")).alias("docs"), F.max("doc_id").alias("keeper"),
    ).where(F.col("docs") >= min_docs).drop("docs")
    gone = lines.join(shared, KEY).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    at = gone.groupBy("doc_id", "version").agg(F.array_sort(F.collect_set("line")).alias("at"))

    def edges(step: int) -> Column:
        """Positions whose neighbour on one side stays."""
        return F.filter("at", lambda line, i: ~F.get("at", i + step).eqNullSafe(line + step))
    return at.select("doc_id", "version", F.arrays_zip(
        edges(-1).alias("first"), edges(1).alias("last")).alias("zero_runs"))


def with_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Each document as struct ``row``, its ``lines``, and its ``zero_runs`` (maybe none)."""
    whole = docs.select(F.struct(*docs.columns).alias("row"), text_lines().alias("lines"),
                        F.col("doc_id").alias("id"), text_version().alias("text_version"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("text_version") == F.col("version"))
    runs = F.coalesce("zero_runs", F.array().cast("array<struct<first:int,last:int>>"))
    return whole.join(bitmaps, same, "left").select("row", "lines", runs.alias("zero_runs"))


def kept_text() -> Column:
    """The text of a row of ``with_bitmaps`` without the lines that its bitmap drops."""
    def between(i: Column) -> Column:
        start = F.coalesce(F.get("zero_runs", i - 1)["last"] + 1, F.lit(0))
        end = F.coalesce(F.get("zero_runs", i)["first"], F.size("lines"))
        return F.slice("lines", start + 1, end - start)
    kept = F.flatten(F.transform(F.sequence(F.lit(0), F.size("zero_runs")), between))
    return F.when(F.size("zero_runs") == 0, F.col("row")["text"]).otherwise(F.array_join(kept, "\n"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with shorter texts."""
    found = with_bitmaps(docs, store(keep_bitmaps(docs, min_chars, min_docs), "bitmaps"))
    return found.select(F.col("row").withField("text", kept_text()).alias("row")).select("row.*")


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document, how many of them go, and a digest of what stays."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    dropped = F.aggregate("zero_runs", F.lit(0), lambda n, run: n + run["last"] - run["first"] + 1)
    return with_bitmaps(docs, store(keep_bitmaps(docs), "bitmaps")).select(
        F.col("row")["doc_id"].alias("doc_id"), F.size("lines").cast("long").alias("n_lines"),
        dropped.cast("long").alias("n_dropped"),
        F.sha2(F.coalesce(kept_text(), F.lit("")), 256).alias("kept_sha256"))

"""Quality rules for documents: a threshold table compiled into one projection.

Every measure is a built-in expression over the whole text and every rule a
comparison of a measure with its limits, so a document is judged in the scan
that reads it: no user functions and no shuffle.

A null text counts as a text without words and fails. Repeated rows are judged
one by one, an empty table gives no rows, and other columns pass through
``judge`` unless a measure has their name.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.sources.tables import read_input

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 3

# Frequent short words of English, German, French and Spanish prose.
STOP_WORDS = (
    "the of and to in a is that for it as was with be by on not he this are or from at "
    "der die das und ist von zu den mit für auf ein eine nicht dem des im sich "
    "le la les et des en un une du que est pour dans qui au par sur ne pas "
    "el los las y del por con una su para es no lo se al como más"
).split()


class Threshold(NamedTuple):
    """A document fails the rule when the measure lies outside the limits."""

    name: str
    measure: str
    least: float | None
    most: float | None


THRESHOLDS = (
    Threshold("length", "n_words", 50, None),
    Threshold("repeated_windows", "repeat_ratio", None, 0.5),
    Threshold("word_length", "mean_word_chars", 2, 15),
    Threshold("symbols", "symbol_ratio", None, 0.1),
    Threshold("stop_words", "stop_word_ratio", 0.02, None),
    Threshold("repeated_lines", "duplicate_line_ratio", None, 0.3),
)
BASE_RULES = ("length", "repeated_windows")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and use it several times in ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Words inside any run of three that occurs twice or more in the array."""
    runs = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    runs = F.slice(runs, 1, F.greatest(F.size(words) - WINDOW + 1, F.lit(0)))

    def places(ordered: Column) -> Column:
        def twice(run: Column, i: Column) -> Column:
            return F.when((run["run"] == F.get(ordered, i - 1)["run"])
                          | (run["run"] == F.get(ordered, i + 1)["run"]), run["at"])
        return F.sort_array(F.filter(F.transform(ordered, twice), lambda at: at.isNotNull()))

    def covered(at: Column) -> Column:
        # Each run adds the words that the one before it did not cover.
        return F.aggregate(
            at, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("words")),
            lambda a, x: F.struct(x.alias("last"),
                                  (a["words"] + F.least(F.lit(WINDOW), x - a["last"])).alias("words")),
            lambda a: a["words"])

    def count(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(
            covered(bind(ordered, places)))
    return bind(runs, count)


def measures(text: Column) -> Column:
    """Counts of a text as one struct."""
    text = F.coalesce(text, F.lit(""))

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"),
            F.char_length(F.array_join(words, "")).alias("word_chars"),
            repeated_words(words).alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).alias("n_stop_words"))

    def of_lines(lines: Column) -> Column:
        return F.struct(F.size(lines).alias("n_lines"),
                        (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"))
    words = F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return F.struct(bind(words, of_words).alias("words"), bind(lines, of_lines).alias("lines"),
                    F.regexp_count(text, F.lit(SYMBOLS)).alias("n_symbols"))


def compile_rules(thresholds: tuple[Threshold, ...]) -> Column:
    """The names of the rules that a row of measures fails."""
    def fails(rule: Threshold) -> Column:
        value = F.col(rule.measure)
        low = value < rule.least if rule.least is not None else F.lit(False)
        high = value > rule.most if rule.most is not None else F.lit(False)
        return F.when(low | high, F.lit(rule.name))
    return F.array_compact(F.array(*[fails(rule) for rule in thresholds]))


def judge(docs: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """Add every measure, ``failed_rules`` and ``kept`` to documents with a text."""
    counted = docs.withColumn("_measures", measures(F.col("text")))
    found = F.col("_measures")
    counts = {
        "n_words": found["words"]["n_words"], "word_chars": found["words"]["word_chars"],
        "n_symbols": found["n_symbols"], "n_dup_lines": found["lines"]["n_dup_lines"],
        "n_repeat_words": found["words"]["n_repeat_words"],
        "n_stop_words": found["words"]["n_stop_words"], "n_lines": found["lines"]["n_lines"],
    }
    counted = counted.withColumns({k: v.cast("long") for k, v in counts.items()}).drop("_measures")

    def ratio(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return counted.withColumns({
        "mean_word_chars": ratio("word_chars", "n_words"),
        "symbol_ratio": ratio("n_symbols", "word_chars"),
        "stop_word_ratio": ratio("n_stop_words", "n_words"),
        "duplicate_line_ratio": ratio("n_dup_lines", "n_lines"),
        "repeat_ratio": ratio("n_repeat_words", "n_words"),
    }).withColumn("failed_rules", compile_rules(thresholds)).withColumn(
        "kept", F.size("failed_rules") == 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents; one row each with its counts and the verdict."""
    judged = judge(read_input(spark, data_dir, "documents").select("doc_id", "text"))
    failed_base = F.arrays_overlap("failed_rules", F.array(*map(F.lit, BASE_RULES)))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed_base.alias("base_failed"), "kept", "failed_rules")

"""Text feed jobs: word counts in batch, per window and per session, and
per-line string measures.

Lines are split on one space; empty tokens are kept except trailing ones (an
empty line is one empty token).  Case, tabs and other characters are part of
words.  ``received_ms`` is the time a line was received.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import code_points, equals_ignore_case, tokens
from eventide.operators.aggregates import word_count
from eventide.operators.windows import sessionize
from eventide.session import table_path
from eventide.sources.sinks import write_table
from eventide.sources.tables import read_table


def words_of(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per token of ``line``."""
    return lines.select(*keep, F.explode(tokens(F.col("line"))).alias("word"))


def word_totals(lines: DataFrame) -> DataFrame:
    return word_count(lines)


def word_count_batch(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every word over all lines, written as the table
    ``word_totals``."""
    lines = read_table(spark, root, "word_lines", ["line"])
    path = table_path(spark, "word_totals", root)
    write_table(word_totals(lines), path)
    return spark.read.parquet(path)


def _timed_words(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, "word_lines", ["received_ms", "line"])
    return words_of(lines.withColumn("t", F.timestamp_millis("received_ms")), "t")


def windowed_word_count(spark: SparkSession, root: str, size: str = "5 seconds") -> DataFrame:
    """Word occurrences per tumbling window of receive time."""
    w = _timed_words(spark, root).groupBy(F.window("t", size).alias("win"), "word").agg(F.count(F.lit(1)).alias("n"))
    return w.select(F.col("win.start").alias("window_start"), F.col("win.end").alias("window_end"), "word", "n")


def sliding_window_word_count(spark: SparkSession, root: str, size: str = "10 seconds",
                              slide: str = "5 seconds") -> DataFrame:
    """Word occurrences per sliding window of receive time."""
    w = (_timed_words(spark, root).groupBy(F.window("t", size, slide).alias("win"), "word")
         .agg(F.count(F.lit(1)).alias("n")))
    return w.select(F.col("win.start").alias("w_start"), F.col("win.end").alias("w_end"), "word", "n")


def session_word_count(spark: SparkSession, root: str, gap_ms: int = 5000) -> DataFrame:
    """Word occurrences per session of a word (gaps over ``gap_ms`` split);
    a session ends ``gap_ms`` after its last occurrence."""
    lines = read_table(spark, root, "word_lines", ["line_no", "received_ms", "line"])
    occ = lines.select("received_ms", "line_no", F.posexplode(tokens(F.col("line"))).alias("pos", "word"))
    s = sessionize(occ, "word", "received_ms", gap_ms, ["received_ms", "line_no", "pos"])
    g = s.groupBy("word", "session").agg(F.min("received_ms").alias("first"), F.max("received_ms").alias("last"),
                                         F.count(F.lit(1)).alias("n"))
    return g.select("word", F.timestamp_millis("first").alias("s_start"),
                    F.timestamp_millis(F.col("last") + gap_ms).alias("s_end"), "n")


def line_string_functions(spark: SparkSession, root: str) -> DataFrame:
    """Per line: code points, token count, first and last token, whether they
    are equal ignoring case, and both joined by ``_``."""
    lines = read_table(spark, root, "word_lines", ["line_no", "line"])
    t = lines.select("line_no", "line", tokens(F.col("line")).alias("tok"))
    first = F.try_element_at("tok", F.lit(1))
    last = F.try_element_at("tok", F.lit(-1))
    return t.select("line_no", code_points(F.col("line")).alias("n_chars"),
                    F.size("tok").alias("n_tokens"), first.alias("first_token"), last.alias("last_token"),
                    equals_ignore_case(first, last).alias("same_ends"),
                    F.concat(first, F.lit("_"), last).alias("joined"))

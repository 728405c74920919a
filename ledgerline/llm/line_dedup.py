"""Removing repeated passages: windows of consecutive lines that occurred before.

Every run of three consecutive lines is hashed, and every run of one or two that is
a long passage by itself. The first occurrence of a window
in the whole corpus stays whole, by document id and position; the lines that any later
occurrence covers are removed, unless it overlaps the first one. Everything runs on built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One or two lines that hold this many words or characters are a window too, beside the one of three lines. Characters
#: count for text that has few spaces.
LONG_WORDS, LONG_CHARS = 51, 250


def _lines(text: Column) -> Column:
    """The lines of a text that aren't blank, trimmed, each with its number and its count of words."""
    lines = F.transform(F.split(text, "\n"), lambda line, i: F.struct(F.trim(line, F.lit(" \t\r")).alias("text"), i.alias("at")))
    lines = F.filter(lines, lambda line: line["text"] != "")
    return F.transform(lines, lambda line: line.withField("words", F.size(F.split(line["text"], "[ \t\r]+"))))


def _windows(lines: Column, i: Column) -> Column:
    """The windows that start at line ``i``, each with its first and last line and two hashes; null for each that there isn't."""
    chars = lambda k: F.length(F.get(lines, i + k)["text"])
    words = lambda k: F.get(lines, i + k)["words"]
    counts = F.array(
        F.when((words(0) >= LONG_WORDS) | (chars(0) >= LONG_CHARS), 1),
        F.when((words(0) + words(1) >= LONG_WORDS) | (chars(0) + chars(1) >= LONG_CHARS), 2),
        F.when(i + 2 < F.size(lines), 3),
    )

    def of(lines_taken: Column) -> Column:
        texts = F.transform(lines_taken, lambda line: line["text"])
        return F.struct(
            F.element_at(lines_taken, 1)["at"].alias("first"), F.element_at(lines_taken, -1)["at"].alias("last"),
            F.xxhash64(texts).alias("h1"), F.xxhash64(F.lit("second"), texts).alias("h2"),
        )

    taken = F.transform(counts, lambda count: F.slice(lines, i + 1, count))
    return F.transform(taken, lambda lines_taken: F.when(lines_taken.isNotNull(), of(lines_taken)))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``removed``, the numbers of the lines that later occurrences cover, of documents that have any."""
    rows = docs.filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    # The array of one array names the lines once, so that no window splits the text again.
    once = F.array(_lines(F.col("text")))
    found = F.transform(once, lambda lines: F.flatten(F.transform(lines, lambda line, i: _windows(lines, i))))
    windows = rows.select("doc_id", F.explode_outer(F.flatten(found)).alias("w")).filter("w IS NOT NULL").select("doc_id", "w.*")
    firsts = (
        windows.groupBy("h1", "h2")
        .agg(F.min(F.struct("doc_id", "first", "last")).alias("origin"), F.max(F.struct("doc_id", "first", "last")).alias("latest"))
        .filter(F.col("origin") != F.col("latest"))
        .select("h1", "h2", "origin")
    )
    # A window that overlaps its first occurrence, as in a run of equal lines, would take lines of that one.
    later = windows.join(firsts, ["h1", "h2"]).filter((F.col("doc_id") != F.col("origin.doc_id")) | (F.col("first") > F.col("origin.last")))
    covered = later.select("doc_id", F.explode(F.sequence("first", "last")).alias("line"))
    return covered.groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("removed"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``, and ``lines_removed`` beside it.

    Null and empty texts stay. A document without an id stays as it is. Rows that
    share a document id and a text are one occurrence and keep the same lines. A
    text with fewer than three lines, 51 words and 250 characters has no window, so it stays.
    """
    marks = repeated_lines(docs.select("doc_id", "text")).select(F.col("doc_id").alias("__id"), F.col("removed").alias("__removed"))
    joined = docs.join(marks, docs["doc_id"] == marks["__id"], "left")
    places = lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), marks["__removed"])
    kept = lambda lines: F.array_join(F.transform(places(lines), lambda i: F.get(lines, i)), "\n")
    # The array of one array names the lines once, as above.
    text = F.when(marks["__removed"].isNull(), docs["text"]).otherwise(F.get(F.transform(F.array(F.split(docs["text"], "\n")), kept), F.lit(0)))
    columns = [text.alias("text") if c == "text" else docs[c] for c in docs.columns if c != "lines_removed"]
    return joined.select(*columns, F.coalesce(F.size("__removed"), F.lit(0)).alias("lines_removed"))

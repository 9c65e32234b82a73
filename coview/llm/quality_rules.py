"""Quality rules: limits on a text's own shape, and line frequency across a host's documents.

Lines that many documents of one host share are boilerplate.  Their hashes
are counted per host over all documents; lines above the limits are removed,
and a document that has little left without them is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coview.llm.line_dedup import WHITE as BLANKS, line_key
from coview.llm.stored import Work
from coview.llm.text import WHITE, Texts, binary_array, chunks, mixed, ranges, window_hashes, words

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
WINDOW = 5


@dataclass(frozen=True)
class Limits:
    """When a document or a line is refused."""

    min_words: int = 10
    max_repeat_percent: int = 20
    #: Characters of a word, on average.
    min_word_chars: int = 3
    max_word_chars: int = 10
    #: Symbols for every 100 words, and repeated lines of 100.
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 30
    #: A line is boilerplate in so many documents of its host at least ...
    line_docs: int = 20
    #: ... and in more than this share of them.
    line_share: float = 0.1
    #: The share of a document's characters that must be left without boilerplate.
    min_left: float = 0.3


def text_figures(t: Texts) -> dict[str, np.ndarray]:
    """Counts of each text: words, their characters, symbols, repeated lines and words in repeated windows."""
    n, w = len(t), words(t)
    doc = np.repeat(np.arange(n), np.diff(w.first))
    solid = ~WHITE[t.data]
    byte_doc = np.repeat(np.arange(n), np.diff(t.offsets))

    is_break = t.data == 0x0A
    breaks = np.flatnonzero(is_break)
    line_at = np.sort(np.concatenate([breaks + 1, t.offsets[:-1]]))
    line_doc = np.repeat(np.arange(n), 1 + np.bincount(byte_doc[breaks], minlength=n))
    kept = np.concatenate([[0], np.cumsum(~is_break)])
    line_code = binary_array(t.data[~is_break], np.append(kept[line_at], kept[-1])).dictionary_encode()
    line_code = line_code.indices.to_numpy()
    filled = np.concatenate([[0], np.cumsum(solid)])
    has_word = np.diff(np.append(filled[line_at], filled[-1])) > 0
    earlier = np.ones(len(line_at), bool)
    earlier[np.unique(line_doc * (len(line_at) + 1) + line_code, return_index=True)[1]] = False

    windows = window_hashes(mixed(w.codes.astype(np.uint64)), WINDOW)
    inside = doc[:len(windows)] == doc[WINDOW - 1:] if len(windows) else np.zeros(0, bool)
    at = np.flatnonzero(inside)
    _, place, times = np.unique(windows[at] ^ mixed(doc[at].astype(np.uint64) + np.uint64(1)),
                                return_inverse=True, return_counts=True)
    covered = np.zeros(len(w.codes), bool)
    again = at[times[place] > 1] if len(at) else at
    covered[ranges(again, np.full(len(again), WINDOW))] = True
    return {
        "n_words": np.diff(w.first),
        "word_chars": np.bincount(byte_doc[solid & ((t.data & 0xC0) != 0x80)], minlength=n),
        "n_symbols": np.bincount(byte_doc[SYMBOLS[t.data]], minlength=n),
        "n_dup_lines": np.bincount(line_doc[earlier & has_word], minlength=n),
        "n_repeat_words": np.bincount(doc[covered], minlength=n)}


FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The figures of column ``text`` in place of the text."""
    for b in batches:
        for t in chunks(b["text"]):
            found, part = text_figures(t), b.slice(t.first, len(t))
            yield pa.RecordBatch.from_arrays(
                [part["id"], *(pa.array(found[k].astype(np.int64)) for k in FIGURES), part["n_lines"], part["rest"]],
                names=["id", *FIGURES, "n_lines", "rest"])


def boilerplate(lines: DataFrame, limits: Limits) -> DataFrame:
    """(host, boiler): the hashes of each host's lines above the limits; a host without any has no row.

    ``lines`` has (host, copy, lines): the text's hash, and the hashes of its lines that are not
    blank.  Copies of a text count as one document of their host, so a text is no boilerplate
    for having been copied whole.  As a line has to be in a share of the host's documents, a
    host's list stays short, however many documents it has.
    """
    hosts = lines.groupBy("host").agg(F.count_distinct("copy").alias("host_docs"))
    found = (lines.select("host", "copy", F.explode("lines").alias("line"))
             .groupBy("line").agg(F.count_distinct("copy").alias("docs"), F.any_value("host").alias("line_host"))
             .where(F.col("docs") >= limits.line_docs).join(hosts, F.col("line_host").eqNullSafe(F.col("host")))
             .where(F.col("docs") > limits.line_share * F.col("host_docs")))
    return found.groupBy("host").agg(F.collect_list("line").alias("boiler"))


def _accepted(limits: Limits) -> Column:
    """Whether a text's words, symbols and lines are like those of prose."""
    return ((F.col("word_chars") >= limits.min_word_chars * F.col("n_words"))
            & (F.col("word_chars") <= limits.max_word_chars * F.col("n_words"))
            & (100 * F.col("n_symbols") <= limits.max_symbol_percent * F.col("n_words"))
            & (100 * F.col("n_dup_lines") <= limits.max_dup_line_percent * F.col("n_lines")))


def apply_rules(docs: DataFrame, limits: Limits = Limits(), id_col: str = "doc_id", text_col: str = "text",
                host_col: str = "source") -> DataFrame:
    """One row for each row of ``docs``: (id, the FIGURES, n_lines, boiler_chars, base_failed, kept, text).

    ``text`` is the text without its host's boilerplate lines, which had ``boiler_chars``
    characters in words.  ``base_failed`` tells a text that is too short or repeats itself too
    much.  ``kept`` is false for it, for a text whose words, symbols or repeated lines are
    beyond the limits, and for one with less than ``min_left`` of its characters left.  A null
    text has no words.  Rows without a host share one.  A row that occurs twice gets its
    verdict twice.

    The texts are read twice: for the hashes of their lines, and to be judged.  They are not shuffled
    as long as the boilerplate of all hosts is small enough to be broadcast.
    """
    work = Work(docs.sparkSession, "quality-rules")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(host_col).cast("string").alias("host"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    line_hash = lambda x: F.xxhash64("host", line_key(x))
    filled = lambda x: F.translate(x, BLANKS, "") != ""
    split = F.split("text", "\n", -1)
    lines = work.store("lines", rows.select("host", F.xxhash64("text").alias("copy"),
                                            F.transform(F.filter(split, filled), line_hash).alias("lines")))
    common = work.store("boilerplate", boilerplate(lines, limits)).withColumnRenamed("host", "_host")
    own = F.filter(split, lambda x: ~(filled(x) & F.array_contains("boiler", line_hash(x))))
    rest = F.when(F.col("boiler").isNull(), F.col("text")).otherwise(F.array_join(own, "\n"))
    judged = (rows.join(common, F.col("host").eqNullSafe(F.col("_host")), "left")
              .select("id", "text", F.size(split).cast("long").alias("n_lines"), rest.alias("rest"))
              .mapInArrow(_figures, T.StructType([T.StructField(k, T.LongType()) for k in ("id", *FIGURES, "n_lines")]
                                                 + [T.StructField("rest", T.StringType())])))
    failed = ((F.col("n_words") < limits.min_words)
              | (100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words")))
    left = F.length(F.translate("rest", BLANKS, "")).cast("long")
    return (judged.withColumn("boiler_chars", F.col("word_chars") - left).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & _accepted(limits) & (left >= limits.min_left * F.col("word_chars")))
            .select(F.col("id").alias(id_col), *FIGURES, "n_lines", "boiler_chars", "base_failed", "kept",
                    F.col("rest").alias("text")))

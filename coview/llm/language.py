"""The language of web pages, from all evidence at once.

A page's text, the language its markup declares, the ending of its host's
name and the habits of its host are fused by Bayes' rule.  What each kind of
evidence is worth is learned from the pages themselves: word-part counts by
declared language give the text likelihoods, and the text's verdicts over
all pages, added up by groups, give the rest.  A host's prior starts from its
domain's, which starts from that of all pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coview.llm.classifier import word_features
from coview.llm.stored import Work
from coview.llm.text import Texts, chunks, words

BUCKETS = 1 << 14
# Languages whose table of word parts is in memory at a time.
BLOCK_LANGUAGES = 200
# Pages that a group's parent counts for in its prior.
PARENT_PAGES = 5.0
# A text speaks with the weight of so many independent word parts at most.
TEXT_WEIGHT = 20.0
NONE = "none"


def visible_text(html: Column) -> Column:
    """The page's words: markup, scripts, styles and comments are left out."""
    plain = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    return F.regexp_replace(plain, r"&[a-zA-Z0-9#]+;", " ")


def address_parts(url: Column) -> dict[str, Column]:
    """Host, registered domain (its last two labels) and ending of a page's address."""
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1))
    return {"host": host, "domain": F.substring_index(host, ".", -2), "suffix": F.substring_index(host, ".", -1)}


def _rows(t: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of all word parts of the texts, end to end, and where each text's begin."""
    w = words(t)
    rows, at = word_features(w.distinct)
    return w, rows % BUCKETS, at


def _counts(languages: list[str]):
    """Per partition, how often each word part occurs in each declared language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), BUCKETS))
        place = {x: k for k, x in enumerate(languages)}
        for b in batches:
            declared = np.array([place.get(x, -1) for x in b.column(0).to_pylist()])
            for t in chunks(b.column(1)):
                w, rows, at = _rows(t)
                lang = np.repeat(declared[t.first:t.last], np.diff(w.first))
                for k in np.unique(lang[lang >= 0]):
                    times = np.bincount(w.codes[lang == k], minlength=len(w.distinct))
                    total[k] += np.bincount(rows, np.repeat(times, np.diff(at)), BUCKETS)
        lang, row = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(lang.astype(np.int32)), pa.array(row.astype(np.int32)),
                                          pa.array(total[lang, row])], names=["lang", "row", "n"])
    return run


def _table(rows: DataFrame, languages: list[str]) -> np.ndarray:
    """log P(word part | language), a row for each of ``languages``."""
    counts = (rows.select("declared", "_words").mapInArrow(_counts(languages), "lang int, row int, n double")
              .groupBy("lang", "row").agg(F.sum("n").alias("n")))
    table = np.full((len(languages), BUCKETS), 0.5)  # its size is fixed, whatever the number of pages
    for lang, row, n in counts.toPandas().itertuples(index=False):
        table[lang, row] += n
    return np.log(table / table.sum(1, keepdims=True))


def _likelihoods(table, n_lang: int):
    """Each page's text log-likelihood by language, the best of them, and the sum of all relative to the best."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = table.value
        for b in batches:
            for t in chunks(b.column(1)):
                w, rows, at = _rows(t)
                n = np.diff(at)
                weight = np.concatenate([[0], np.cumsum(n[w.codes])])
                count = np.diff(weight[w.first])
                found = np.empty((len(t), n_lang))
                for k in range(n_lang):
                    part = np.diff(np.concatenate([[0.0], np.cumsum(logs[k][rows])])[at])
                    found[:, k] = np.diff(np.concatenate([[0.0], np.cumsum(part[w.codes])])[w.first])
                found *= np.minimum(1, TEXT_WEIGHT / np.maximum(count, 1))[:, None]
                best = found.max(1)
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).slice(t.first, len(t)), pa.ListArray.from_arrays(
                        pa.array(np.arange(len(t) + 1) * n_lang, pa.int32()), pa.array(found.ravel())),
                     pa.array(best), pa.array(np.exp(found - best[:, None]).sum(1))],
                    names=["_page", "_logs", "_best", "_sum"])
    return run


def _text_evidence(rows: DataFrame, languages: list[str], work: Work) -> DataFrame:
    """(_page, _first, _logs, _top, _total): each page's text log-likelihoods, a row for each block of languages.

    ``_first`` is the place of the block's first language, ``_top`` the page's best
    value in all blocks, and ``_total`` the sum of all its values relative to that.
    """
    blocks = []
    for first in range(0, len(languages), BLOCK_LANGUAGES):
        block = languages[first:first + BLOCK_LANGUAGES]
        table = rows.sparkSession.sparkContext.broadcast(_table(rows, block))
        found = rows.select("_page", "_words").mapInArrow(
            _likelihoods(table, len(block)), "_page long, _logs array<double>, _best double, _sum double")
        blocks.append(work.store(f"texts-{first}", found.withColumn("_first", F.lit(first))))
        table.destroy()
    page = Window.partitionBy("_page")
    return (reduce(DataFrame.unionByName, blocks).withColumn("_top", F.max("_best").over(page))
            .withColumn("_total", F.sum(F.col("_sum") * F.exp(F.col("_best") - F.col("_top"))).over(page))
            .drop("_best", "_sum"))


def _smoothed(votes: DataFrame, key: str, parent: DataFrame | None, parent_key: str | None, n_lang: int) -> DataFrame:
    """P(language | group) with ``PARENT_PAGES`` pages of the parent group's shares added."""
    sums = votes.groupBy(*[k for k in (key, parent_key) if k], "lang").agg(F.sum("vote").alias("n"))
    if parent is None:
        share = F.lit(1.0 / n_lang)
    else:
        sums = sums.join(parent.withColumnRenamed("p", "_up"), [k for k in (parent_key, "lang") if k])
        share = F.col("_up")
    total = F.sum("n").over(Window.partitionBy(key)) if key else F.sum("n").over(Window.partitionBy())
    return (sums.withColumn("p", (F.col("n") + PARENT_PAGES * share) / (total + PARENT_PAGES))
            .select(*[k for k in (key,) if k], "lang", "p"))


def page_languages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, language, probability, text_language, declared, host) of every row of ``pages``.

    Null pages and addresses are empty ones; a page without words is judged by
    the rest of its evidence.  Rows that repeat an id are judged one by one and
    all returned.  If no page declares a language, ``language`` is null.
    """
    work = Work(pages.sparkSession, "page-languages")
    html = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    declared = F.lower(F.regexp_extract(html, r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([a-zA-Z]{2,3})""", 1))
    rows = pages.select(F.col(id_col).alias("_id"), *[c.alias(k) for k, c in address_parts(F.col(url_col)).items()],
                        F.when(declared == "", NONE).otherwise(declared).alias("declared"),
                        visible_text(html).alias("_words"))
    # Every row gets a number of its own, so repeated ids stay apart.
    rows = work.store("pages", rows.withColumn("_page", F.monotonically_increasing_id()))
    # Codes have two or three letters, so there are 18,252 at most.
    codes = (rows.where(F.col("declared") != NONE).groupBy("declared").count()
             .orderBy(F.desc("count"), "declared").collect())
    languages = [r["declared"] for r in codes]
    if not languages:
        return rows.select(F.col("_id").alias(id_col), F.lit(None).cast("string").alias("language"),
                           F.lit(None).cast("double").alias("probability"),
                           F.lit(None).cast("string").alias("text_language"), "declared", "host")

    known = work.store("texts", _text_evidence(rows, languages, work).join(rows.drop("_words"), "_page"))
    known = (known.select("*", F.posexplode("_logs").alias("_place", "_log"))
             .withColumn("lang", F.col("_first") + F.col("_place")).withColumn("_text", F.col("_log") - F.col("_top")))
    # The text's own verdict on each page, as one vote shared among the languages.
    votes = known.withColumn("vote", F.exp("_text") / F.col("_total"))
    n_lang = len(languages)
    per_lang = F.sum("n").over(Window.partitionBy("lang"))

    def likelihood(key: str, name: str) -> DataFrame:
        """log P(value | language), a row for each value and language."""
        sums = votes.groupBy(key, "lang").agg(F.sum("vote").alias("n"))
        return sums.select(key, "lang", F.log((F.col("n") + 0.5) / (per_lang + 10)).alias(name))

    overall = votes.groupBy("lang").agg(F.sum("vote").alias("n")).select("lang", (
        (F.col("n") + 1) / (F.sum("n").over(Window.partitionBy()) + n_lang)).alias("p"))
    by_domain = _smoothed(votes, "domain", overall, None, n_lang)
    by_host = work.store("hosts", _smoothed(votes, "host", by_domain, "domain", n_lang))

    scored = (known.select("_page", "host", "suffix", "declared", "lang", "_text")
              .join(work.store("declared", likelihood("declared", "_declared")), ["declared", "lang"])
              .join(work.store("suffix", likelihood("suffix", "_suffix")), ["suffix", "lang"])
              .join(by_host, ["host", "lang"])
              .withColumn("score", F.col("_text") + F.col("_declared") + F.col("_suffix") + F.log("p")))
    best = (scored.groupBy("_page").agg(
        F.max(F.struct("score", (-F.col("lang")).alias("k"))).alias("top"), F.max(F.struct("_text", (-F.col("lang")).alias("k"))).alias("text_top"),
        F.collect_list("score").alias("scores")))  # a score for each language
    names = F.split(F.lit(",".join(languages)), ",")
    share = 1 / F.aggregate(F.transform("scores", lambda x: F.exp(x - F.col("top.score"))), F.lit(0.0), lambda a, b: a + b)
    return (best.join(rows.select("_page", "_id", "declared", "host"), "_page")
            .select(F.col("_id").alias(id_col), F.get(names, -F.col("top.k")).alias("language"),
                    share.alias("probability"), F.get(names, -F.col("text_top.k")).alias("text_language"),
                    "declared", "host"))

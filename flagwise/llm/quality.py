"""Quality rules per document, and verdicts on whole hosts.

Each document is measured and held against fixed rules. The share of failing documents of
each host is then shrunk towards that of all hosts, by a beta prior fitted to the hosts
themselves, so that a host with three documents isn't judged like one with three million.
Documents of a host whose shrunk rate is over the limit are rejected with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagwise.llm.scratch import Scratch
from flagwise.llm.text import SPACES, join_by_key, text_of

#: Characters that prose seldom holds.
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
#: A host is rejected when more than this share of its documents fails, after shrinking.
HOST_LIMIT = 0.5


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Measures of each text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``.

    ``n_repeat_words`` counts the words that lie in a window of five words found twice or more in the
    text. A null or empty text has zero for all.
    """
    text = text_of(text_col)
    step = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(host_col).alias("host"),
        F.xxhash64(text).alias("text_key"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.array_remove(F.split(text, SPACES), "").alias("words"),
    )
    n = F.size("words")
    step = step.select(
        "doc_id",
        "host",
        "text_key",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        n.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.when(n > WINDOW, F.transform(F.sequence(F.lit(1), n - WINDOW + 1), lambda i: F.xxhash64(F.slice("words", i, WINDOW)))).alias("windows"),
    )
    # Only texts with a repeated window need their windows sorted.
    repeats = F.size("windows") > F.size(F.array_distinct("windows"))
    step = step.withColumn(
        "ordered", F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    ).drop("windows")
    return step.withColumn("n_repeat_words", _covered(F.col("ordered"))).drop("ordered")


def _covered(ordered: Column) -> Column:
    """Words covered by windows that have an equal neighbour in the ordered list of (hash, position)."""
    hashes = lambda k: F.get(ordered, k)["h"]
    twice = F.filter(ordered, lambda w, k: (hashes(k - 1) == w["h"]) | (hashes(k + 1) == w["h"]))
    places = F.sort_array(F.transform(twice, lambda w: w["i"]))
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    add = lambda seen, i: F.struct(
        (seen["n"] + i + WINDOW - F.greatest(i, seen["end"])).alias("n"), (i + WINDOW).alias("end")
    )
    return F.coalesce(F.aggregate(places, start, add)["n"], F.lit(0)).cast("long")


def base_failed() -> Column:
    """Too short, or more than a fifth of the words repeated."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def fails_a_rule() -> Column:
    """The document's vote against its host: a fixed rule, many symbols, odd word lengths or repeated lines."""
    length = F.try_divide("word_chars", "n_words")
    return (
        base_failed()
        | (F.col("n_symbols") > 0.1 * F.col("n_words"))
        | ~length.between(2, 15)
        | (F.col("n_dup_lines") > 0.3 * F.col("n_words"))
    )


def host_rates(measured: DataFrame) -> DataFrame:
    """Per ``host``: documents, failures, and the failure rate shrunk by an empirical beta prior.

    The prior's mean and strength come from the hosts' own rates by the method of moments. Where hosts
    differ by no more than chance, as one host alone does, all have the rate of all documents together.
    """
    hosts = measured.groupBy("host").agg(
        F.count("*").alias("host_docs"), F.sum(F.coalesce(fails_a_rule(), F.lit(True)).cast("long")).alias("host_failed")
    )
    hosts = hosts.withColumn("rate", F.col("host_failed") / F.col("host_docs"))
    # Sampling alone spreads the rates by mean * (1 - mean) / documents; the rest is between hosts.
    spread = hosts.agg(
        F.avg("rate").alias("mean"), F.coalesce(F.var_samp("rate"), F.lit(0.0)).alias("var"), F.avg(1 / F.col("host_docs")).alias("inverse"),
        (F.sum("host_failed") / F.sum("host_docs")).alias("overall"),
    ).first()
    mean = spread["mean"] or 0.0
    between = (spread["var"] or 0.0) - mean * (1 - mean) * (spread["inverse"] or 0.0)
    if between > 0:
        strength = max(1.0, mean * (1 - mean) / between - 1)
        shrunk = (F.col("host_failed") + mean * strength) / (F.col("host_docs") + strength)
    else:
        shrunk = F.lit(spread["overall"] or 0.0)
    return hosts.select("host", "host_docs", "host_failed", shrunk.alias("host_rate"))


def judge_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", host_limit: float = HOST_LIMIT
) -> DataFrame:
    """Every document with its measures, ``base_failed``, its host's rate and ``kept``.

    A document is rejected if it fails a fixed rule, or if its host is rejected. Rows without a host
    form one host. Repeated rows are judged alike and each count. Other columns are ignored; an empty
    table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    measured = scratch.save(measure(docs, id_col, text_col, host_col), "measured")
    hosts = host_rates(measured).withColumnRenamed("host", "judged_host")
    return measured.join(hosts, F.col("host").eqNullSafe(F.col("judged_host")), "left").select(
        *[c for c in measured.columns],
        base_failed().alias("base_failed"),
        "host_rate",
        (~base_failed() & (F.col("host_rate") <= host_limit)).alias("kept"),
    )


def keep_good_documents(docs: DataFrame, **columns: str) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_documents` keeps, with all their columns."""
    judged = judge_documents(docs, **columns)
    rejected = judged.where(~F.col("kept")).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_text")).distinct()
    rejected = Scratch(docs.sparkSession, "quality-rejected").save(rejected, "rejected")
    return join_by_key(docs, rejected, "left_anti", columns.get("id_col", "doc_id"), columns.get("text_col", "text"))

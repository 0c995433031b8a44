"""Language identification by words first, and by shorter and shorter letter sequences for unseen words.

A word that the training texts hold often enough scores by its log frequency in each language. An
unseen word is covered from left to right by known letter sequences, the longest first.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

#: The model is fitted on about this many labelled documents at most, chosen by a hash of their text. Languages
#: share this number evenly, and what a rare one leaves over goes to the others.
TRAIN_DOCS = 20_000
#: The most frequent words, and the most frequent letter sequences of each length, kept for a language.
KEPT_WORDS = 5_000
KEPT_GRAMS = 3_000
LONGEST_GRAM = 4
UNKNOWN = "und"
MAX_REMEMBERED = 200_000


def sampling_rates(documents: dict[str, int], most: int) -> dict[str, float]:
    """Each language's share of documents to take, so that about ``most`` are taken in all and rare languages stay whole."""
    rates, left = {}, most
    for done, (lang, n) in enumerate(sorted(documents.items(), key=lambda item: item[1])):
        rates[lang] = min(1.0, left / (len(documents) - done) / n)
        left -= rates[lang] * n
    return rates


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", train_docs: int = TRAIN_DOCS) -> pd.DataFrame:
    """Count words and letter sequences per language; rows: ``lang``, ``kind`` (0: word, n: of n letters), ``gram``, ``n``, ``total``.

    The result has at most ``KEPT_WORDS`` + ``LONGEST_GRAM`` * ``KEPT_GRAMS`` rows for each language.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    rates = sampling_rates({r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}, train_docs)
    if any(rate < 1 for rate in rates.values()):
        rate = F.create_map(*[F.lit(part) for pair in rates.items() for part in pair])[F.col("lang")]
        rows = rows.where((rate >= 1) | (F.xxhash64("text") / 2.0**64 + 0.5 < rate))
    words = (
        rows.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("gram"))
        .groupBy("lang", "gram")
        .agg(F.count("*").alias("n"))
    )
    marked = F.concat(F.lit(" "), "gram", F.lit(" "))
    pieces = words.select(
        "lang", "n", F.explode(F.sequence(F.lit(1), F.lit(LONGEST_GRAM))).alias("kind"), marked.alias("word")
    ).where(F.length("word") >= F.col("kind"))
    pieces = pieces.select(
        "lang", "n", "kind", F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - F.col("kind") + 1), lambda i: F.substring("word", i, F.col("kind")))).alias("gram")
    )
    grams = pieces.groupBy("lang", "kind", "gram").agg(F.sum("n").alias("n"))
    counts = words.select("lang", F.lit(0).alias("kind"), "gram", "n").unionByName(grams)
    group = Window.partitionBy("lang", "kind")
    totals = counts.groupBy("lang", "kind").agg(F.sum("n").alias("total"))
    # Words seen once are never kept, and they are most of all words.
    best = counts.where("kind > 0 or n > 1").withColumn("place", F.row_number().over(group.orderBy(F.desc("n"), "gram")))
    best = best.where(F.col("place") <= F.when(F.col("kind") == 0, KEPT_WORDS).otherwise(KEPT_GRAMS))
    return best.join(totals, ["lang", "kind"]).drop("place").toPandas()


class Scorer:
    """Scores texts with a model that :func:`fit` made."""

    def __init__(self, model: pd.DataFrame) -> None:
        self.languages = sorted(model["lang"].unique())
        column = {lang: i for i, lang in enumerate(self.languages)}
        self._grams: dict[tuple[int, str], np.ndarray] = {}
        totals = {(r.lang, r.kind): r.total for r in model.drop_duplicates(["lang", "kind"]).itertuples()}
        # A word or sequence that a language lacks counts as seen half a time there.
        floor = {k: np.log([0.5 / (totals.get((lang, k), 0) + 1) for lang in self.languages]) for k in range(LONGEST_GRAM + 1)}
        for r in model.itertuples():
            self._grams.setdefault((r.kind, r.gram), floor[r.kind].copy())[column[r.lang]] = np.log(r.n / r.total)
        for scores in self._grams.values():
            scores -= scores.mean()
        self._words: dict[str, np.ndarray] = {}
        self._letters = regex.compile(r"\p{L}+")

    def _score(self, word: str) -> np.ndarray:
        known = self._grams.get((0, word))
        if known is not None:
            return known
        marked, at, total = f" {word} ", 0, np.zeros(len(self.languages))
        while at < len(marked):
            for n in range(min(LONGEST_GRAM, len(marked) - at), 0, -1):
                known = self._grams.get((n, marked[at : at + n]))
                if known is not None:
                    total += known
                    break
            at += n
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        """The best language and its share of the probability; ``und`` and 0 without letters or without a model."""
        total, seen = np.zeros(len(self.languages)), False
        if self.languages and text:
            remembered = self._words
            counts = Counter(self._letters.findall(text.lower()))
            for word, n in counts.items():
                scores = remembered.get(word)
                if scores is None:
                    if len(remembered) >= MAX_REMEMBERED:
                        remembered.clear()
                    scores = remembered[word] = self._score(word)
                total += n * scores
            seen = bool(counts)
        if not seen:
            return UNKNOWN, 0.0
        share = np.exp(total - total.max())
        best = int(total.argmax())
        return self.languages[best], float(share[best] / share.sum())


def predict_languages(docs: DataFrame, model: pd.DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every row, from the text alone.

    A null text, or one without letters, is ``und`` with score 0, as is everything if the model saw no
    language. Equal scores go to the first language in alphabetical order. Other columns are ignored; an
    empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            found = [scorer.predict(value.as_py()) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([lang for lang, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())], names=schema.names
            )

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def held_out(id_col: str = "doc_id") -> Column:
    """A quarter of the documents, chosen by id, from which nothing is learnt."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))

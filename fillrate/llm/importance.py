"""Choose documents that resemble a target, by importance resampling.

Two generative models are fitted, one of good text and one of all text.  Each gives
the probability of hashed words and word pairs, where case and
punctuation count.  A document's weight is
the ratio of its probabilities under the two.  Adding Gumbel noise to the log
of the weights and keeping the largest draws documents without replacement in
proportion to their weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillrate.llm.tables import stored, uniform
from fillrate.llm.words import Words, text_column, word_blocks

BUCKETS = 1 << 16
#: Rows that the last, exact step of the selection sorts at most, unless that many scores are equal.
SORT_ROWS = 100_000


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all words and word pairs, and the row of each."""
    pairs, first = words.ngrams(2)
    rows = np.concatenate([words.row_of_word(), np.repeat(np.arange(words.rows), np.diff(first))])
    return (np.concatenate([words.hashes, pairs]) & np.uint64(BUCKETS - 1)).astype(np.int64), rows


def ngram_counts(docs: DataFrame) -> np.ndarray:
    """Occurrences of each bucket in ``docs`` (``text``), counted in every partition and then added up."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for words in word_blocks(batch.column(0), marks=True):
                total += np.bincount(_features(words)[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = (docs.select(text_column("text", lower=False).alias("text")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(BUCKETS)
    out[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return out


def log_ratio(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of the buckets' probabilities in the target over those in all text, smoothed by one count."""
    return (np.log((target + 1) / (target.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS)))


def log_weight(ratio: np.ndarray, text: str = "text") -> Column:
    """Log of a text's importance weight; 0 for a text without words."""
    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts))
        for words in word_blocks(texts, marks=True):
            buckets, rows = _features(words)
            out[words.row:words.row + words.rows] = np.bincount(rows, ratio[buckets], words.rows)
        return pa.array(out)

    return weigh(text_column(text, lower=False))


def largest(scored: DataFrame, n: int, score: str = "score", tie: str = "doc_id") -> DataFrame:
    """The ``n`` rows with the largest ``score``, ties to smaller ``tie``.

    Counts per range of scores narrow down where the last row lies, so only
    few rows are sorted, however large ``n`` is.
    """
    if n <= 0:
        return scored.limit(0)
    low, high, above = None, None, 0  # the last row lies in [low, high], with ``above`` rows over it
    while True:
        inside = scored if low is None else scored.where(F.col(score).between(low, high))
        low, high, rows = inside.agg(F.min(score), F.max(score), F.count(score)).first()
        if not rows or n >= above + rows:
            return scored if low is None else scored.where(F.col(score) >= low)
        if rows <= SORT_ROWS or low == high:
            break
        width = (high - low) / 4096
        bins = (inside.groupBy(F.floor((F.col(score) - low) / width).alias("bin"))
                .agg(F.count("*").alias("rows"), F.min(score).alias("low"), F.max(score).alias("high"))
                .orderBy(F.desc("bin")).collect())
        for b in bins:
            if above + b.rows >= n:
                low, high = b.low, b.high
                break
            above += b.rows
        if (low, high) == (bins[-1].low, bins[0].high):
            break
    order = Window.partitionBy(F.lit(0)).orderBy(F.col(score).desc(), F.col(tie).asc_nulls_last())
    last = (scored.where(F.col(score).between(low, high)).withColumn("_place", F.row_number().over(order))
            .where(F.col("_place") <= n - above).drop("_place"))
    return scored.where(F.col(score) > high).unionByName(last)


def resample(docs: DataFrame, target: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """Draw ``share`` of ``docs`` so that they resemble ``target``.

    Both have ``text``; ``docs`` also ``doc_id``.  Returns ``doc_id``,
    ``log_weight`` and ``score`` (with noise) of the documents drawn,
    ``round(share * rows)`` of them.  A null or empty text has log weight 0.
    Noise comes from ``doc_id`` and ``seed``, so runs agree.  Without target
    text all documents weigh nearly the same.
    """
    ratio = log_ratio(ngram_counts(target), ngram_counts(docs))
    gumbel = -F.log(-F.log(uniform("doc_id", seed=seed) * (1 - 1e-12)))
    scored = stored(docs.select("doc_id", log_weight(ratio).alias("log_weight"))
                    .withColumn("score", F.col("log_weight") + gumbel))
    return largest(scored, round(share * scored.count()))

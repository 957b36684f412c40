"""Grade how toxic texts are, with a cumulative-link ordinal model.

Severity grades are ordered, so one set of word weights serves all of them:
the weights place a text on a line, and increasing thresholds cut the line
into grades.  The expected severity is the sum of the chances of passing each
threshold.  Words and their first bytes are the features, so that inflected
and compound forms of an insult are known too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillrate.llm.tables import stored
from fillrate.llm.words import Words, text_column, word_blocks

PREFIX_BYTES = (4, 5, 6)
#: Most features considered and kept.
CONSIDERED, KEPT = 50_000, 2_000
#: Toxic texts that must hold a feature: so many, and such a share of them.
LEAST_DOCUMENTS, LEAST_SHARE = 4, 0.01
#: A feature's odds must be so many times higher in toxic texts, and its log
#: odds so many standard errors above 0.
LEAST_ODDS, LEAST_Z = 50.0, 3.0


def _features(words: Words) -> list[np.ndarray]:
    """One array per kind of feature: each word's hash and those of its first bytes."""
    return [words.hashes, *(p ^ np.uint64(k) for k, p in zip(PREFIX_BYTES, words.prefixes, strict=True))]


class _Lookup:
    """Positions of hashes in a short sorted list; a table of bits settles most misses at once."""

    def __init__(self, known: np.ndarray):
        self.known = known
        self.bits = np.zeros(1 << 20, bool)
        self.bits[known & np.uint64((1 << 20) - 1)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``hashes`` a known one stands, and its position in the list."""
        at = np.flatnonzero(self.bits[hashes & np.uint64((1 << 20) - 1)])
        place = np.minimum(np.searchsorted(self.known, hashes[at]), max(len(self.known) - 1, 0))
        same = self.known[place] == hashes[at] if len(self.known) else np.zeros(len(at), bool)
        return at[same], place[same]


def _documents_per_feature(docs: DataFrame, known: np.ndarray | None = None) -> DataFrame:
    """In how many texts each feature occurs, of all features or of ``known`` ones."""
    lookup = None if known is None else _Lookup(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_blocks(batch.column(0), PREFIX_BYTES):
                rows, found = words.row_of_word(), []
                for hashes in _features(words):
                    at = slice(None) if lookup is None else lookup.find(hashes)[0]
                    pairs = np.empty(len(hashes[at]), [("f", np.uint64), ("r", np.int64)])
                    pairs["f"], pairs["r"] = hashes[at], rows[at]
                    found.append(np.unique(pairs)["f"])
                features, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(features.view(np.int64)), pa.array(n)], ["feature", "n"])

    return (docs.select(text_column("text").alias("text")).mapInArrow(count, "feature long, n long")
            .groupBy("feature").agg(F.sum("n").alias("n")))


@dataclass
class SeverityModel:
    features: np.ndarray    # sorted hashes
    weights: np.ndarray     # one per feature, shared by all thresholds
    thresholds: np.ndarray  # increasing, one fewer than there are grades

    def chances(self, scores: np.ndarray) -> np.ndarray:
        """For each score, the chance of passing each threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -50, 50)))


def _sparse(words: Words, lookup: _Lookup) -> tuple[np.ndarray, np.ndarray]:
    """Row and position of each known feature that the block's texts hold."""
    rows, keys = words.row_of_word(), []
    for hashes in _features(words):
        at, place = lookup.find(hashes)
        keys.append(rows[at] * len(lookup.known) + place)
    keys = np.unique(np.concatenate(keys))
    row = keys // max(len(lookup.known), 1)
    return row, keys - row * len(lookup.known)


def _fit(rows: np.ndarray, at: np.ndarray, grades: np.ndarray, n_features: int, steps: int = 400, rate: float = 0.1,
         decay: float = 1e-6) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of greatest likelihood, by Adam over all rows at
    once.  Harmless and toxic texts count the same in total.  All features speak
    for toxicity, so no weight may fall below 0."""
    levels = int(grades.max())
    share = np.where(grades > 0, 0.5 / max((grades > 0).sum(), 1), 0.5 / max((grades == 0).sum(), 1))
    cuts = np.concatenate([[1.0], np.zeros(levels - 1)])  # the first threshold, then logs of the gaps
    params = np.concatenate([np.ones(n_features), cuts])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        weights, cuts = params[:n_features], params[n_features:]
        gaps = np.exp(cuts[1:])
        edges = np.concatenate([[-np.inf], cuts[0] + np.concatenate([[0.0], np.cumsum(gaps)]), [np.inf]])
        score = np.bincount(rows, weights[at], len(grades))
        with np.errstate(over="ignore"):
            low, high = (1 / (1 + np.exp(score - edges[grades + i])) for i in (0, 1))
        chance = np.maximum(high - low, 1e-12)
        by_score = share * (1 - high - low)
        by_edge = (np.bincount(grades, share * low * (1 - low) / chance, levels + 2)
                   - np.bincount(grades + 1, share * high * (1 - high) / chance, levels + 2))[1:-1]
        tail = np.cumsum(by_edge[::-1])[::-1]
        slope = np.concatenate([np.bincount(at, by_score[rows], n_features) + decay * weights,
                                [tail[0]], tail[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        params = params - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        params[:n_features] = np.maximum(params[:n_features], 0)
    cuts = params[n_features:]
    return params[:n_features], cuts[0] + np.concatenate([[0.0], np.cumsum(np.exp(cuts[1:]))])


def fit_severity(labelled: DataFrame, levels: int = 3) -> SeverityModel:
    """Fit the model on ``labelled`` (``text``, ``grade`` from 0, harmless, upwards).

    Where the labels know only 0 and 1, texts of grade 1 are spread over
    ``levels`` grades of about equal size by how many of the features that tell
    toxic texts from harmless ones they hold.  Rows without a grade are left out.  Without
    texts of both kinds the model gives severity 0 to everything.  The caller
    bounds the number of rows: what they hold of the chosen features is
    gathered to fit the weights.
    """
    labelled = stored(labelled.where(F.col("grade").isNotNull()).select("text", F.col("grade").cast("int").alias("grade")))
    bad, good = labelled.where("grade > 0"), labelled.where("grade <= 0")
    n_bad, n_good = bad.count(), good.count()
    common = (_documents_per_feature(bad).where(F.col("n") >= max(LEAST_DOCUMENTS, LEAST_SHARE * n_bad))
              .orderBy(F.desc("n"), "feature").limit(CONSIDERED).toArrow())
    if not common.num_rows or not n_good:
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.full(levels, 50.0))
    known = common.column("feature").to_numpy().view(np.uint64)
    order = np.argsort(known)
    known, in_bad = known[order], common.column("n").to_numpy()[order]
    seen = _documents_per_feature(good, known).toArrow()
    in_good = np.zeros(len(known))
    in_good[np.searchsorted(known, seen.column("feature").to_numpy().view(np.uint64))] = seen.column("n").to_numpy()
    odds = np.log((in_bad + .5) / (n_bad - in_bad + .5)) - np.log((in_good + .5) / (n_good - in_good + .5))
    z = odds / np.sqrt(1 / (in_bad + .5) + 1 / (in_good + .5))
    z[odds < np.log(LEAST_ODDS)] = 0
    known = np.sort(known[np.argsort(-z, kind="stable")[:min(KEPT, int((z >= LEAST_Z).sum()))]])
    if not len(known):
        return SeverityModel(known, np.zeros(0), np.full(levels, 50.0))
    lookup = _Lookup(known)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grades = batch.column(1).to_numpy()
            for words in word_blocks(batch.column(0), PREFIX_BYTES):
                row, at = _sparse(words, lookup)
                parts = np.searchsorted(row, np.arange(words.rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(grades[words.row:words.row + words.rows]),
                                                  pa.ListArray.from_arrays(pa.array(parts), pa.array(at))], ["grade", "at"])

    rows = (labelled.select(text_column("text").alias("text"), "grade")
            .mapInArrow(gather, "grade int, at array<long>").toArrow().combine_chunks())
    grades, at = np.maximum(rows.column("grade").to_numpy(), 0), rows.column("at").combine_chunks()
    held = np.diff(at.offsets.to_numpy())
    if grades.max() == 1:
        steps = np.quantile(held[grades == 1], np.arange(1, levels) / levels)
        grades = np.unique(np.where(grades == 1, 1 + np.searchsorted(steps, held, "left"), 0), return_inverse=True)[1]
    weights, thresholds = _fit(np.repeat(np.arange(len(grades)), held), at.flatten().to_numpy(), grades, len(known))
    return SeverityModel(known, weights, thresholds)


def severity(model: SeverityModel, text: str = "text") -> Column:
    """Struct of a text's expected ``severity`` (0 to the highest grade) and
    ``toxic``: whether any grade above 0 is at least as likely as none.  A null
    or empty text scores as one without known words."""
    @F.arrow_udf("severity double, toxic boolean")
    def judge(texts: pa.Array) -> pa.Array:
        lookup, score = _Lookup(model.features), np.zeros(len(texts))
        for words in word_blocks(texts, PREFIX_BYTES):
            row, at = _sparse(words, lookup)
            score[words.row:words.row + words.rows] = np.bincount(row, model.weights[at], words.rows)
        chances = model.chances(score)
        return pa.StructArray.from_arrays([pa.array(chances.sum(1)), pa.array(chances[:, 0] >= 0.5)],
                                          ["severity", "toxic"])

    return judge(text_column(text))

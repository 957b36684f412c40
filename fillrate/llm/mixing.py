"""Mix sources to target shares of the words, repeating small sources.

Every source gets a target number of words.  A target of 2.4 times the
source's size means two complete passes over the source and then a weighted
sample without replacement (Efraimidis and Spirakis) for the rest: a document
of quality ``w`` draws the key ``-ln(u) / w``, and documents are taken by
rising key until the words are used up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fillrate.llm.tables import join_lookup, stored, uniform
from fillrate.llm.words import text_column, word_blocks

#: Bins per doubling of the sampling key: one bin holds under 0.1 % of a source.
KEY_BINS = 512
PLAN = ["source_size", "target", "_passes", "_cut"]


@F.arrow_udf(T.DoubleType())
def _quality(texts: pa.Array) -> pa.Array:
    out = np.full(len(texts), 0.05)
    for words in word_blocks(texts):
        rows, counts = words.row_of_word(), words.counts
        order = np.lexsort((words.hashes, rows))
        h, r = words.hashes[order], rows[order]
        new = np.ones(len(h), bool)
        new[1:] = (h[1:] != h[:-1]) | (r[1:] != r[:-1])
        distinct = np.bincount(r[new], minlength=words.rows)
        variety = np.log1p(distinct) / np.log1p(np.maximum(counts, 1))
        out[words.row:words.row + words.rows] = np.clip(variety, 0.05, 1)
    return pa.array(out)


def quality_weight(text: str = "text") -> Column:
    """Variety of a text's vocabulary, from 0.05 (one word over and over, or
    none at all) to 1 (no word repeated): ``log(1 + distinct) / log(1 + words)``."""
    return _quality(text_column(text))


@F.arrow_udf(T.LongType())
def _word_count(texts: pa.Array) -> pa.Array:
    texts = texts.cast(pa.large_binary())
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1] if n else np.zeros(1, int)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    out = np.zeros(n, np.int64)
    for i in range(n):
        part = data[offsets[i]:offsets[i + 1]]
        space = (part == 32) | ((part >= 9) & (part <= 13))
        # each word is followed by exactly one space that has a non-space before it
        out[i] = np.count_nonzero(space[1:] & ~space[:-1])
    return pa.array(out)


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than space, tab and line breaks; 0 for null."""
    return _word_count(F.concat(F.coalesce(F.col(text), F.lit("")), F.lit("\n")))


def source_targets(sizes: DataFrame, weights: tuple, max_passes: int) -> DataFrame:
    """Target words per source: shares by weight, none above ``max_passes``
    times the source's size.

    ``sizes`` has one row per source (``source``, ``source_size``).  Sources in
    code point order, null last, take the weights in turn.  Targets add up to
    the size of all sources.  What a full source can't take is shared among
    the others by weight: ordered by how soon they fill up, the first ones are
    at their limit and the rest get the same number of words per weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1
    s = (sizes.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
         .withColumn("_limit", F.col("source_size").cast("double") * max_passes)
         .withColumn("_fills_at", F.col("_limit") / F.col("_weight")))
    filling = Window.orderBy("_fills_at", F.col("source").asc_nulls_last())
    full, rest = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    s = s.withColumn("_per_weight", (F.sum("source_size").over(everything)
                                     - F.coalesce(F.sum("_limit").over(full), F.lit(0.0)))
                     / F.sum("_weight").over(rest))
    # the first source that doesn't fill up sets the level for itself and all after it
    turn = F.when(F.col("_per_weight") <= F.col("_fills_at"),
                  F.struct("_fills_at", F.col("source").isNull().alias("last"), "source"))
    level = F.min_by("_per_weight", turn).over(everything)
    return s.select("source", "source_size",
                    F.least("_limit", F.coalesce(level, F.col("_fills_at")) * F.col("_weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple = (5, 2, 1), max_passes: int = 3, seed: int = 0,
                quality: Column | None = None) -> DataFrame:
    """Decide how often the mix takes each document.

    Adds to ``docs`` (``doc_id``, ``text``, ``source``): ``size`` in words,
    ``source_size``, ``target`` (the source's), ``copies`` (0 to
    ``max_passes``) and ``taken`` (``copies * size``); existing columns of
    these names are replaced.  ``quality`` gives the sampling weight, above 0;
    by default :func:`quality_weight`.

    Documents are taken whole, so a source misses its target by at most half of
    the document at the cut.  Runs agree, as keys come from ``doc_id``, text
    and ``seed``.  Equal rows share a key and are taken or left together.  A
    null text has size 0; null is a source like any other; an empty table
    gives no rows.

    The cut in each source is found from word sums per range of keys; only the
    documents of one such range are sorted, so no task holds a whole source.
    """
    weight = quality_weight() if quality is None else quality
    draw = (-F.log(uniform("doc_id", F.coalesce("text", F.lit("")), seed=seed) * (1 - 1e-12))
            / F.greatest(weight.cast("double"), F.lit(1e-6)))
    docs = docs.drop("size", "source_size", "target", "copies", "taken")
    docs = docs.withColumns({"size": word_count(), "_key": draw})
    slim = stored(docs.select("source", "size", "_key",
                              F.floor(F.log2("_key") * KEY_BINS).cast("int").alias("_bin")))

    bins = stored(slim.groupBy("source", "_bin").agg(F.sum("size").alias("_words")))
    sizes = bins.groupBy("source").agg(F.sum("_words").alias("source_size"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = stored(source_targets(sizes, weights, max_passes).withColumn("_passes", passes.cast("int"))
                  .withColumn("_rest", F.col("target") - F.col("_passes") * F.col("source_size")))

    rising = Window.partitionBy("source").orderBy("_bin")
    cut_bins = (join_lookup(bins, plan.select("source", "_rest"), "source")
                .withColumn("_before", F.sum("_words").over(rising) - F.col("_words"))
                .where((F.col("_before") <= F.col("_rest")) & (F.col("_before") + F.col("_words") > F.col("_rest")))
                .select("source", F.col("_bin").alias("_cut_bin"), "_before", "_rest"))
    inside = join_lookup(slim, cut_bins, "source", "inner").where(F.col("_bin") == F.col("_cut_bin"))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("_key"))
    same = F.sum("size").over(Window.partitionBy("source", "_key"))
    fits = F.col("_before") + F.col("_upto") - F.col("_same") / 2 <= F.col("_rest")
    last = (inside.withColumns({"_upto": upto, "_same": same}).groupBy("source", "_cut_bin")
            .agg(F.max(F.when(fits, F.col("_key"))).alias("_last")))
    # without a document that fits, the cut is where the range begins
    cuts = last.select("source", F.coalesce("_last", F.pow(F.lit(2.0), F.col("_cut_bin") / KEY_BINS) * (1 - 1e-9))
                       .alias("_cut"))
    plan = stored(plan.join(cuts.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")), "left")
                  .select("source", *PLAN))

    sampled = (F.col("_key") <= F.col("_cut")) & (F.col("_passes") < max_passes)
    return (join_lookup(docs, plan, "source")
            .withColumn("copies", F.col("_passes") + F.coalesce(sampled, F.lit(False)).cast("int"))
            .withColumn("taken", F.col("copies") * F.col("size"))
            .drop("_key", "_passes", "_cut"))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row of :func:`mix_sources` ``copies`` times."""
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).drop("_copy")

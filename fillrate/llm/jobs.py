"""Corpus jobs over a folder holding the Parquet tables ``documents``,
``embeddings``, ``pages``, ``benchmark``, ``labels`` and ``conversations``.

Every job takes ``(spark, data_dir)`` and returns a DataFrame over the whole
of its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillrate.llm import (decontamination, importance, lines, mixing, near_duplicates, neighbours, secrets, sharding, toxicity,
                          urls)
from fillrate.llm.tables import stored

SHARDS = 24
#: Labelled documents that a model is fitted on at most.
LABELLED_ROWS = 10_000
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of all sources, weighted
    5, 2, 1 in turn, as large as the corpus, with no document used over 3 times."""
    return (mixing.mix_sources(read(spark, data_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken", "copies"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    return (urls.judge_urls(read(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)
            .select("page_id", "host", "path", "rule", "verdict", "strict_hits", "soft_hits"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, with its size and checksum."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = read(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return (sharding.assign_shards(docs, SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    F.col("slot").cast("long").alias("slot"), "grown_shard"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    vectors = neighbours.usable_vectors(read(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return neighbours.search(stored(neighbours.build_index(vectors)), vectors.where(F.col("id") % 20 == 0))


def labelled_documents(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> DataFrame:
    """Up to ``rows`` labelled documents, picked by a hash of their id."""
    chosen = labels.where(F.col("doc_id").isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that resemble those labelled as good: as large a share of the
    corpus as is good among the labelled ones."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    good = labelled_documents(docs, labels.where("quality = 1"))
    share = labels.agg(F.avg("quality")).first()[0] or 0.0
    return importance.resample(docs, good, share)


def severity_model(spark: SparkSession, data_dir: str, docs: DataFrame) -> toxicity.SeverityModel:
    labels = read(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("grade"))
    return toxicity.fit_severity(labelled_documents(docs, labels))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document and whether it is toxic."""
    docs = read(spark, data_dir, "documents")
    judged = toxicity.severity(severity_model(spark, data_dir, docs))
    return docs.select("doc_id", judged.alias("judged")).select("doc_id", "judged.severity", "judged.toxic")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates.near_duplicates(read(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark, with the item and the evidence."""
    return decontamination.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses because other documents share them,
    and the digest of what is left."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return lines.LineIndex.build(docs).clean(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many credentials of each kind every document holds, and where."""
    docs = read(spark, data_dir, "documents").select("doc_id", secrets.secret_spans("text").alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    plain = F.filter("found", lambda s: s["kind"] != "literal")
    return docs.select("doc_id", *[count(kind) for kind in secrets.PATTERNS],
                       F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))

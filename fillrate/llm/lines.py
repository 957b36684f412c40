"""Remove lines that many documents share, reversibly.

The exact state is a table of references: which document holds which line.
Documents are inserted and deleted by adding rows to it.  Beside it, cuckoo
filters hold the lines that are too common at present; unlike Bloom filters
they can forget.  A document's lines are tested against the filters first, and
only the few that may be common are looked up in the exact table.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillrate.llm.tables import stored

LEAST_CHARS, LEAST_DOCUMENTS = 40, 5
_SPACE = " \t\n\x0b\x0c\r"
#: Common lines per filter, and the size up to which all filters are sent to every executor.
SHARD_LINES, BROADCAST_BYTES = 200_000, 64 << 20
_FILTER = "shard int, slots binary"


def line_key(line: str, least_chars: int) -> bytes | None:
    """Digest of a line without outer white space and with A-Z in lower case; None if it is shorter."""
    line = line.strip(_SPACE)
    return hashlib.md5(line.encode().lower()).digest() if len(line) >= least_chars else None


class CuckooFilter:
    """A set of 16-byte keys that may take a stranger for a member, but never the reverse.

    Each key leaves a 16-bit mark in one of two buckets of four slots.  A mark
    that finds both full pushes another one on to its second bucket.
    """

    def __init__(self, slots: np.ndarray):
        self.slots = slots

    @classmethod
    def of(cls, keys: list[bytes]) -> CuckooFilter:
        buckets = 1 << max(2, int(len(keys) / 3).bit_length())
        while True:
            made = cls(np.zeros((buckets, 4), np.uint16))
            if all(made.insert(k) for k in keys):
                return made
            buckets *= 2

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        halves = keys.reshape(-1, 2)
        marks = np.maximum(halves[:, 1] & np.uint64(0xFFFF), np.uint64(1))
        first = (halves[:, 0] & np.uint64(len(self.slots) - 1)).astype(np.int64)
        return marks.astype(np.uint16), first, self._other(first, marks)

    def _other(self, bucket, mark):
        return (bucket ^ (mark.astype(np.int64) * 0x5BD1E995)) & (len(self.slots) - 1)

    def contains(self, keys: list[bytes]) -> np.ndarray:
        marks, one, two = self._places(np.frombuffer(b"".join(keys), np.uint64))
        return ((self.slots[one] == marks[:, None]) | (self.slots[two] == marks[:, None])).any(1)

    def insert(self, key: bytes) -> bool:
        """Add ``key``; False if the filter is too full, which leaves it unfit for use."""
        marks, one, two = self._places(np.frombuffer(key, np.uint64))
        mark, bucket = marks[0], one[0]
        if not (self.slots[bucket] == 0).any():
            bucket = two[0]
        for kick in range(500):
            free = np.flatnonzero(self.slots[bucket] == 0)
            if len(free):
                self.slots[bucket, free[0]] = mark
                return True
            mark, self.slots[bucket, kick % 4] = self.slots[bucket, kick % 4], mark
            bucket = self._other(bucket, mark)
        return False

    def delete(self, key: bytes) -> None:
        """Forget ``key``, which must have been inserted."""
        marks, one, two = self._places(np.frombuffer(key, np.uint64))
        for bucket in (one[0], two[0]):
            held = np.flatnonzero(self.slots[bucket] == marks[0])
            if len(held):
                self.slots[bucket, held[0]] = 0
                return


def _shard(key: str | Column, shards: int) -> Column:
    return F.pmod(F.crc32(key), F.lit(shards)).cast("int")


@dataclass
class LineIndex:
    """Which documents hold which lines, and filters of the lines that are common.

    ``references`` has ``key``, ``doc_id`` and ``change``: 1 where a document
    was inserted, -1 where it was deleted.  ``filters`` has one row per shard.
    """

    references: DataFrame
    filters: DataFrame
    shards: int
    least_chars: int = LEAST_CHARS
    least_documents: int = LEAST_DOCUMENTS

    @classmethod
    def build(cls, docs: DataFrame, least_chars: int = LEAST_CHARS, least_documents: int = LEAST_DOCUMENTS) -> LineIndex:
        """Index ``docs`` (``doc_id``, ``text``).  Rows without a ``doc_id`` are not counted."""
        references = stored(_references(docs, 1, least_chars))
        common = stored(_counts(references).where(F.col("documents") >= least_documents))
        shards = 1 + common.count() // SHARD_LINES

        def fill(rows: pd.DataFrame) -> pd.DataFrame:
            slots = CuckooFilter.of(rows["key"].tolist()).slots
            return pd.DataFrame({"shard": rows["shard"].iloc[:1].tolist(), "slots": [slots.tobytes()]})

        filters = common.select("key", _shard("key", shards).alias("shard")).groupBy("shard").applyInPandas(fill, _FILTER)
        return cls(references, stored(filters), shards, least_chars, least_documents)

    def insert(self, docs: DataFrame) -> LineIndex:
        """The index with ``docs`` added.  They must be new to it."""
        return self._changed(docs, 1)

    def delete(self, docs: DataFrame) -> LineIndex:
        """The index without ``docs``, as if they had never been inserted."""
        return self._changed(docs, -1)

    def _changed(self, docs: DataFrame, change: int) -> LineIndex:
        new = stored(_references(docs, change, self.least_chars))
        references, touched = self.references.unionByName(new), new.select("key").distinct()
        common = lambda rows: (_counts(rows.join(touched, "key", "left_semi"))
                               .where(F.col("documents") >= self.least_documents).select("key"))
        was, now = common(self.references), common(references)
        moved = (now.join(was, "key", "left_anti").withColumn("add", F.lit(True))
                 .unionByName(was.join(now, "key", "left_anti").withColumn("add", F.lit(False)))
                 .withColumn("shard", _shard("key", self.shards)))
        refill = stored(_counts(references).where(F.col("documents") >= self.least_documents)
                        .select("key", _shard("key", self.shards).alias("shard")))

        def update(old: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
            held = old["slots"].tolist()
            filled = CuckooFilter(np.frombuffer(held[0], np.uint16).reshape(-1, 4).copy()) if held else CuckooFilter.of([])
            for key in rows["key"][~rows["add"].astype(bool)]:
                filled.delete(key)
            full = not all([filled.insert(k) for k in rows["key"][rows["add"].astype(bool)]])
            shard = (old if held else rows)["shard"].iloc[:1].tolist()
            return pd.DataFrame({"shard": shard, "slots": [None if full else filled.slots.tobytes()]})

        def fill(rows: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"shard": rows["shard"].iloc[:1].tolist(),
                                 "slots": [CuckooFilter.of(rows["key"].tolist()).slots.tobytes()]})

        updated = stored(self.filters.groupBy("shard").cogroup(moved.groupBy("shard")).applyInPandas(update, _FILTER))
        full = updated.where("slots is null").select("shard")
        refilled = refill.join(full, "shard", "left_semi").groupBy("shard").applyInPandas(fill, _FILTER)
        return LineIndex(stored(references), stored(updated.where("slots is not null").unionByName(refilled)),
                         self.shards, self.least_chars, self.least_documents)

    def may_be_common(self) -> Column | None:
        """Whether the filters know ``key``; None if they are too large to send to every executor."""
        size = self.filters.agg(F.sum(F.octet_length("slots"))).first()[0] or 0
        if size > BROADCAST_BYTES:
            return None
        held = {r.shard: CuckooFilter(np.frombuffer(r.slots, np.uint16).reshape(-1, 4)) for r in self.filters.collect()}
        sent = self.filters.sparkSession.sparkContext.broadcast(held)

        @F.arrow_udf("boolean")
        def known(keys: pa.Array, shards: pa.Array) -> pa.Array:
            keys, shards = np.array(keys.to_pylist(), object), shards.to_numpy()
            out = np.zeros(len(keys), bool)
            for shard, of_shard in sent.value.items():
                at = np.flatnonzero(shards == shard)
                if len(at):
                    out[at] = of_shard.contains(keys[at].tolist())
            return pa.array(out)

        return known("key", _shard("key", self.shards))

    def clean(self, docs: DataFrame) -> DataFrame:
        """``docs`` without their common lines, with ``n_lines`` (before) and ``n_dropped``.

        A line held by at least ``least_documents`` documents goes from all but
        the largest ``doc_id`` that holds it; there all its repeats stay.  The
        rest is joined by newlines again.  A null or empty text is one empty
        line and becomes empty.  Rows without a ``doc_id`` stay whole.  Columns
        of the names above are replaced.
        """
        maybe = self.may_be_common()
        held = _net(self.references)
        held = held if maybe is None else stored(held.where(maybe))
        counts = stored(_counts(held).where(F.col("documents") >= self.least_documents).select("key", "holder"))
        drops = (held.join(counts, "key").where("doc_id <> holder")
                 .groupBy("doc_id").agg(F.collect_list("key").alias("_keys")))
        least_chars = self.least_chars

        @F.arrow_udf("text string, n_lines long, n_dropped long")
        def remove(texts: pa.Array, keys: pa.Array) -> pa.Array:
            out = []
            for text, gone in zip(texts, keys, strict=True):
                lines, gone = (text.as_py() or "").split("\n"), set(gone.as_py() or ())
                kept = [x for x in lines if line_key(x, least_chars) not in gone] if gone else lines
                out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
            return pa.StructArray.from_arrays([pa.array(x, t) for x, t in zip(
                zip(*out, strict=True) if out else ((), (), ()), (pa.string(), pa.int64(), pa.int64()), strict=True)],
                ["text", "n_lines", "n_dropped"])

        # the lists grow with the documents, so both are shuffled whatever their size
        return (docs.join(stored(drops).hint("merge"), "doc_id", "left").withColumn("_clean", remove("text", "_keys"))
                .withColumns({c: F.col(f"_clean.{c}") for c in ("text", "n_lines", "n_dropped")}).drop("_clean", "_keys"))


def _references(docs: DataFrame, change: int, least_chars: int) -> DataFrame:
    @F.arrow_udf("array<binary>")
    def keys(texts: pa.Array) -> pa.Array:
        found = ({line_key(x, least_chars) for x in (t.as_py() or "").split("\n")} for t in texts)
        return pa.array([[k for k in f if k is not None] for f in found], pa.list_(pa.binary()))

    return (docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.explode(keys("text")).alias("key"))
            .withColumn("change", F.lit(change)))


def _net(references: DataFrame) -> DataFrame:
    """The lines that documents hold after all insertions and deletions."""
    return references.groupBy("key", "doc_id").agg(F.sum("change").alias("change")).where("change > 0").drop("change")


def _counts(references: DataFrame) -> DataFrame:
    """For each line the number of documents that hold it and the largest of them."""
    held = _net(references) if "change" in references.columns else references
    return held.groupBy("key").agg(F.count("*").alias("documents"), F.max("doc_id").alias("holder"))

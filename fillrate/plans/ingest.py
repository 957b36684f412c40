"""Loading extract files into the run, tag and calendar tables exactly once.

Each call parses only the lines that the store doesn't hold yet and commits,
in one commit, the loaded rows of every target, the quarantined lines and the
ledger's counts for those lines.  A rerun finds every line and loads nothing;
of a file that has grown it loads the added lines.  A run that stopped before
its commit left nothing visible, so the next run loads the same lines again
without duplicates.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fillrate.sources import extracts
from fillrate.sources.store import TableStore


def ingest_extracts(store: TableStore, lines: DataFrame,
                    kinds: tuple[str, ...] = ("runs", "tags", "timeline")) -> bool:
    """Append the not yet loaded lines among ``lines`` to the store.

    Returns True if a batch was committed.
    """
    pending = lines.where(extracts.extract_kind().isin(list(kinds)))
    if store.exists("files"):
        line = ["file_name", "line_no"]
        # the header is in no table; the ledger has a row for each file whose header was read
        known = store.read("files").select("file_name", F.lit(1).alias("line_no"))
        for name in (*kinds, "quarantine"):
            known = known.unionByName(store.read(name).select(*line))
        pending = pending.join(known, line, "left_anti")
    if pending.limit(1).count() == 0:
        return False
    return store.commit(_tables_of(store, extracts.unique_lines(pending), kinds), "append",
                        batch=uuid.uuid4().hex) is not None


def _tables_of(store: TableStore, lines: DataFrame, kinds: tuple[str, ...]) -> dict[str, DataFrame]:
    """The rows that ``lines`` add to each target, the quarantine and the ledger.

    Lines are parsed once, into intermediate tables that all of these read.
    """
    parsed = {k: store.scratch(extracts.parse_lines(lines, k)) for k in kinds}
    tables = {k: extracts.loaded_rows(parsed[k], k) for k in kinds}
    tables["quarantine"] = reduce(DataFrame.unionByName, [extracts.rejected_rows(p) for p in parsed.values()])
    tables["files"] = extracts.file_summary(parsed)
    return tables


def load_folder(store: TableStore, folder: str) -> None:
    """Make the store's tables hold exactly what the extract files in ``folder`` say.

    Each target, the quarantine and the ledger replace their earlier versions in
    one commit, so the folder may also have changed or lost lines since.
    """
    lines = extracts.read_extract_folder(store.spark, folder)
    store.commit(_tables_of(store, lines, ("runs", "tags", "timeline")), "replace")


def loaded_table(store: TableStore, kind: str) -> DataFrame:
    """All rows loaded so far into the target ``kind``."""
    schema = extracts.EXTRACT_SCHEMAS[kind]
    full = T.StructType([T.StructField("file_name", T.StringType()),
                         T.StructField("line_no", T.IntegerType()), *schema.fields])
    return store.read(kind, full)


def file_ledger(store: TableStore) -> DataFrame:
    """Per loaded file: target, data lines, loaded and rejected counts."""
    counts = ["data_lines", "loaded", "rejected"]
    return (store.read("files", extracts.FILE_SUMMARY_SCHEMA).groupBy("file_name", "target")
            .agg(*[F.sum(c).alias(c) for c in counts]))


def quarantine(store: TableStore) -> DataFrame:
    """Every rejected line so far, with its reason."""
    return store.read("quarantine", extracts.QUARANTINE_SCHEMA)

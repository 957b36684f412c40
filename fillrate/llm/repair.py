"""Repair the structure of damaged conversations with the fewest changes.

Roles should read ``(system? (user assistant)+)?``.  Turns are aligned to every
feasible length of that alternating string by edit distance; the cheapest
alignment so far limits the band of cells that the next ones visit, and equal
costs are settled by comparing the edits.  Long conversations are aligned in
blocks of turns whose results are joined, so no task aligns a whole one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fillrate.llm.tables import stored

#: Turns aligned at once.
BLOCK = 16
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
NEVER = 1 << 30
#: What may follow: 0 at the start, 1 after system, 2 after user, 3 after assistant.
ENDS = (0, 3)
RESULT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


def _grammar(state: int, length: int, system: bool) -> str:
    """``length`` roles that may follow ``state``, with a system turn first if asked for."""
    roles = "au" if state == 2 else "ua"
    return "s" * system + (roles * (length // 2 + 1))[:length - system]


def _align(turns: str, target: str, limit: int) -> tuple[int, str]:
    """Cheapest edits that give ``turns`` the roles ``target``, the least in
    ASCII order if several are; nothing above ``limit`` is looked for.

    A turn is its role's initial, upper-case if its text is truncated, or ``#``
    if it has to go.
    """
    n, m = len(turns), len(target)

    def least(rows: int, roles: int) -> int:
        return (roles - rows) * INSERT if roles > rows else (rows - roles) * DELETE

    cost = [[NEVER] * (m + 2) for _ in range(n + 2)]
    for i in range(n, -1, -1):
        for j in range(m, -1, -1):
            if i == n and j == m:
                cost[i][j] = 0
            elif least(i, j) + least(n - i, m - j) <= limit:
                cost[i][j] = min((c + cost[a][b] for _, c, a, b in _edits(turns, target, i, j)), default=NEVER)
    if cost[0][0] > limit:
        return NEVER, ""
    i = j = 0
    audit = []
    while i < n or j < m:
        edit, _, i, j = min(e for e in _edits(turns, target, i, j) if e[1] + cost[e[2]][e[3]] == cost[i][j])
        audit.append(edit)
    return cost[0][0], "".join(audit)


def _edits(turns: str, target: str, i: int, j: int) -> list[tuple[str, int, int, int]]:
    out = []
    if i < len(turns):
        out.append(("D", DELETE, i + 1, j))
    if j < len(target):
        if target[j] != "s":
            out.append(("I", INSERT, i, j + 1))
        if i < len(turns) and turns[i] != "#":
            more = TRUNCATED if turns[i].isupper() else 0
            if turns[i].lower() == target[j]:
                out.append(("K", more, i + 1, j + 1))
            if target[j] != "s":
                out.append(("R", REROLE + more, i + 1, j + 1))
    return out


@lru_cache(1 << 16)
def align_block(turns: str) -> tuple[tuple[int, int, int, str], ...]:
    """Cheapest edits of a block from each state to each other: from, to, cost, audit."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for state in range(4):
        for system in (False, True)[:2 if state == 0 else 1]:
            for length in sorted(range(system, 3 * len(turns) + 4), key=lambda m: abs(m - len(turns))):
                target = _grammar(state, length, system)
                end = {"s": 1, "u": 2, "a": 3}[target[-1]] if target else state
                limit = best.get((state, end), (DELETE * len(turns) + 4 * INSERT, ""))[0]
                if (length - len(turns)) * INSERT > limit or (len(turns) - length) * DELETE > limit:
                    continue
                found = _align(turns, target, limit)
                if found[0] < NEVER:
                    best[state, end] = min(best.get((state, end), found), found)
    return tuple((*key, *value) for key, value in sorted(best.items()))


def chain(blocks: list) -> tuple[int, str]:
    """Cheapest edits of consecutive blocks, from the start to a proper end.

    Equal costs never belong to audits of which one begins the other, so the
    best way to each state is all that later blocks need.  What all ways have
    in common is settled and put aside.
    """
    ways, settled = {0: (0, "")}, []
    for block in blocks:
        after: dict[int, tuple[int, str]] = {}
        for begin, end, cost, audit in block:
            if begin in ways:
                way = ways[begin][0] + cost, ways[begin][1] + audit
                after[end] = min(after.get(end, way), way)
        common = len(commonprefix([audit for _, audit in after.values()]))
        settled.append(next(iter(after.values()))[1][:common])
        ways = {end: (cost, audit[common:]) for end, (cost, audit) in after.items()}
    cost, audit = min(ways[s] for s in ENDS if s in ways)
    return cost, "".join([*settled, audit])


_WAY = T.StructType([T.StructField("begin", T.IntegerType()), T.StructField("end", T.IntegerType()),
                     T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType())])


@F.arrow_udf(T.ArrayType(_WAY))
def _ways(turns: pa.Array) -> pa.Array:
    way = pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])
    return pa.array([[dict(zip(_WAY.names, w, strict=True)) for w in align_block(t)] for t in turns.to_pylist()], pa.list_(way))


@F.arrow_udf(T.StructType(_WAY.fields[2:]))
def _chain(blocks: pa.Array) -> pa.Array:
    done = [chain([[tuple(w.values()) for w in block] for block in b.as_py()]) for b in blocks]
    return pa.array([{"cost": c, "audit": a} for c, a in done], pa.struct([("cost", pa.int64()), ("audit", pa.string())]))


class _Conversation:
    """One conversation read turn by turn; only its digest and counts are kept."""

    def __init__(self, plan: tuple):
        self.conv, self.counts, self.cost, self.audit = plan
        self.at = self.state = self.illegal = self.distinct = 0
        self.turn = self.first_turn = self.initial = None
        self.digest, self.lines = hashlib.sha256(), 0

    def say(self, role: str | None, text: str) -> None:
        role = role or ("assistant" if self.state == 2 else "user")
        self.state = {"s": 1, "u": 2, "a": 3}[role[0]]
        self.digest.update(("\n" * (self.lines > 0) + f"{role}:{text}").encode())
        self.lines += 1

    def insert(self) -> None:
        while self.at < len(self.audit) and self.audit[self.at] == "I":
            self.say(None, "")
            self.at += 1

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None and turn != self.turn:
            self.distinct += 1
            self.turn = turn
            self.first_turn = turn if self.first_turn is None else self.first_turn
        if self.initial is not None:
            self.illegal += self.initial + role[:1] not in ("su", "ua", "au")
        self.initial = role[:1]
        self.insert()
        edit = self.audit[self.at]
        self.at += 1
        if edit != "D":
            self.say(role if edit == "K" else None, text)

    def row(self) -> tuple:
        self.insert()
        gaps = 0 if self.turn is None else self.turn - self.first_turn + 1 - self.distinct
        return (self.conv, gaps, *self.counts, self.illegal, self.cost, self.audit, self.digest.hexdigest())


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's audit, which comes ahead of its turns."""
    types = [pa.int64()] * 7 + [pa.string()] * 2
    names = [f.split()[0] for f in RESULT.split(", ")]
    now, done = None, []
    for batch in batches:
        for conv, at, turn, role, text, blank, duplicate, truncated, cost, audit in zip(
                *(c.to_pylist() for c in batch.columns), strict=True):
            if at >= 0:
                now.add(turn, role, text)
                continue
            if now:
                done.append(now.row())
            now = _Conversation((conv, (blank, duplicate, truncated), cost, audit))
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], names)
            done = []
    if now:
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(now.row(), types, strict=True)], names)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; rows go by
    ``turn``, null first, then by role and text.  A null role or text counts as
    one space.  Blank and repeated turns have to go; a text without a closing
    mark is truncated.  ``audit`` lists the edits (Keep, Rerole, Delete, Insert).
    Other columns are ignored; an empty table gives an empty one.
    """
    order = ["conv_id", "turn", "role", "text"]
    placed = stored(turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                                 F.coalesce("text", F.lit(" ")).alias("text"))
                    .repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("at", F.monotonically_increasing_id()))
    same = Window.partitionBy("conv_id", "role", "_digest").orderBy("at")
    initial = F.substring("role", 1, 1)
    slim = (placed.select("conv_id", "at", F.col("role"), F.sha2("text", 256).alias("_digest"),
                          F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
                          (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
                          (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*+\z")).alias("cut"))
            .withColumn("duplicate", ~F.col("blank") & (F.row_number().over(same) > 1))
            .withColumn("truncated", F.col("cut") & ~F.col("blank") & ~F.col("duplicate")))
    turn = (F.when(F.col("blank") | F.col("duplicate"), "#").when(F.col("truncated"), F.upper("initial"))
            .otherwise(F.col("initial")))
    faults = ["blank", "duplicate", "truncated"]
    blocks = (slim.groupBy("conv_id", F.floor(F.col("at") / BLOCK).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("at", turn.alias("turn")))).alias("turns"),
                   *[F.sum(F.col(f).cast("long")).alias(f) for f in faults])
              .withColumn("ways", _ways(F.array_join("turns.turn", ""))))
    plans = (blocks.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", "ways"))).alias("blocks"),
                                           *[F.sum(f).alias(f) for f in faults])
             .withColumn("plan", _chain(F.col("blocks.ways")))
             .select("conv_id", F.lit(-1).cast("long").alias("at"), *faults, "plan.cost", "plan.audit"))
    rows = placed.unionByName(plans, allowMissingColumns=True).select(
        "conv_id", "at", F.col("turn").cast("long").alias("turn"), "role", "text", *faults, "cost", "audit")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "at").mapInArrow(_finish, RESULT)

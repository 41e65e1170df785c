"""Repair of chat conversations with the cheapest edits.

A repaired conversation has the roles ``system? (user assistant)+``, or nothing at all.  Its
turns are kept, given another role, deleted, or inserted with an empty text.  What matters of a
conversation is one letter for each turn's role and one for its fault.  Going backward over
these, the cost of finishing from each state is kept at checkpoints only, about as many as a
stretch between two is long; going forward, each stretch is computed again and the
alphabetically first of the cheapest edits are written down.  Texts are read once more to apply them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from math import inf, isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import stored

BLANKS = " \t\n\x0b\x0c\r"
FINE, BLANK, DUPLICATE, TRUNCATED = "-", "b", "d", "t"
DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5

# What was last said: nothing, by the system, by the user, by the assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ANSWER = (USER, USER, ASSISTANT, USER)      # who speaks next, if it isn't the system
SPEAKERS = (None, "system", "user", "assistant")
WRITTEN = 4096          # rows of a written batch


def _after(role: str, state: int) -> int | None:
    """The state once a turn with this role's first letter follows, or None where it may not."""
    if role == "s":
        return SYSTEM if state == NOTHING else None
    return ANSWER[state] if role == SPEAKERS[ANSWER[state]][0] else None


def _with_inserts(costs: tuple) -> tuple:
    user, assistant = costs[USER], costs[ASSISTANT]
    best = {USER: min(user, INSERT_COST + assistant), ASSISTANT: min(assistant, INSERT_COST + user)}
    return (min(costs[NOTHING], INSERT_COST + best[USER]), min(costs[SYSTEM], INSERT_COST + best[USER]), best[USER], best[ASSISTANT])


END = _with_inserts((0, inf, inf, 0))


def _choices(role: str, fault: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn in alphabetical order, with their costs and the states they lead to."""
    yield DELETE, DELETE_COST, state
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        if _after(role, state) is not None:
            yield KEEP, extra, _after(role, state)
        yield REROLE, extra + REROLE_COST, ANSWER[state]


@lru_cache(1 << 16)
def _before(role: str, fault: str, costs: tuple) -> tuple[int, tuple]:
    """Costs from each state before a turn, given those after it: their least, and what each is above that."""
    own = _with_inserts(tuple(min(c + costs[to] for _, c, to in _choices(role, fault, s)) for s in range(4)))
    return min(own), tuple(c - min(own) for c in own)


@lru_cache(1 << 16)
def _chosen(role: str, fault: str, costs: tuple, state: int) -> tuple[str, int]:
    """The alphabetically first of the cheapest edits up to and with a turn, and the state after it."""
    least, own = _before(role, fault, costs)
    edits = ""
    while True:
        left = least + own[state]
        options = {edit: to for edit, cost, to in _choices(role, fault, state) if cost + costs[to] == left}
        if DELETE not in options and INSERT_COST + least + own[ANSWER[state]] == left:
            edits, state = edits + INSERT, ANSWER[state]
        else:
            edit = min(options)
            return edits + edit, options[edit]


def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """Cost and letters of the alphabetically first of the cheapest edits of a conversation."""
    size = isqrt(len(roles)) + 1
    costs, total, checkpoints = END, 0, {}
    for i in range(len(roles) - 1, -1, -1):
        if (i + 1) % size == 0 or i + 1 == len(roles):
            checkpoints[i + 1] = costs
        least, costs = _before(roles[i], faults[i], costs)
        total += least
    total += costs[NOTHING]
    state, edits = NOTHING, []
    for begin in range(0, len(roles), size):
        end = min(begin + size, len(roles))
        after = [checkpoints[end]]
        for i in range(end - 1, begin, -1):
            after.append(_before(roles[i], faults[i], after[-1])[1])
        for i in range(begin, end):
            edit, state = _chosen(roles[i], faults[i], after.pop(), state)
            edits.append(edit)
    while state not in (NOTHING, ASSISTANT):
        edits.append(INSERT)
        state = ANSWER[state]
    return total, "".join(edits)


def _filled(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))


def _place() -> list[Column]:
    """Columns that order the turns of a conversation; equal ones are copies."""
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]


def _letters(turns: DataFrame) -> DataFrame:
    """``roles`` and ``faults`` of each conversation, a letter for each of its turns in order."""
    text = F.rtrim("text", F.lit(BLANKS))
    fault = (F.when(text == "", BLANK).when(F.right(text, F.lit(1)).isin(".", "!", "?"), FINE).otherwise(TRUNCATED))
    key = ["conv_id", "turn", "role", "digest"]
    counted = (_filled(turns).select("conv_id", "turn", "role", F.unhex(F.md5("text")).alias("digest"), fault.alias("fault"))
               .groupBy(*key).agg(F.count("*").alias("copies"), F.first("fault").alias("fault")))
    # The first turn of those with equal role and text counts, all others are duplicates.
    first = (counted.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn")).alias("at"))
             .select("conv_id", "at.turn", "role", "digest", F.lit(0).cast("long").alias("copies"), F.lit(None).cast("string").alias("fault")))
    marked = (counted.unionByName(first).groupBy(*key)
              .agg(F.sum("copies").alias("copies"), F.max("fault").alias("fault"), F.bool_or(F.col("fault").isNull()).alias("first")))
    again = F.when(F.col("fault") == BLANK, BLANK).otherwise(DUPLICATE)
    role = F.left("role", F.lit(1))
    ordered = (marked.repartitionByRange("conv_id", *_place()).sortWithinPartitions("conv_id", *_place())
               .select("conv_id", "copies", F.when(role.isin("s", "u", "a"), role).otherwise("?").alias("role"),
                       F.when(F.col("first"), F.col("fault")).otherwise(again).alias("fault"), again.alias("again"),
                       F.spark_partition_id().alias("part")))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each stretch of a conversation in a batch, as ``part`` and ``batch`` order them."""
        for number, batch in enumerate(batches):
            conv = batch.column("conv_id")
            runs = conv.to_pylist()
            starts = [i for i in range(len(runs)) if i == 0 or runs[i] != runs[i - 1]]
            copies, roles, faults, again = (batch.column(c).to_pylist() for c in ("copies", "role", "fault", "again"))
            many = range(len(runs))
            roles = [roles[i] * copies[i] for i in many]
            faults = [faults[i] + again[i] * (copies[i] - 1) for i in many]
            bounds = list(zip(starts, [*starts[1:], len(runs)]))
            yield pa.RecordBatch.from_arrays(
                [conv.take(pa.array(starts, pa.int64())), pa.array([batch.column("part")[0].as_py()] * len(starts) if starts else [], pa.int32()),
                 pa.array([number] * len(starts), pa.int32()),
                 *(pa.array(["".join(x[a:b]) for a, b in bounds], pa.string()) for x in (roles, faults))],
                names=["conv_id", "part", "batch", "roles", "faults"])

    schema = turns.select("conv_id").schema.add("part", "integer").add("batch", "integer").add("roles", "string").add("faults", "string")
    stretches = (ordered.mapInArrow(join, schema).groupBy("conv_id")
                 .agg(F.array_sort(F.collect_list(F.struct("part", "batch", "roles", "faults"))).alias("all")))
    return stretches.select("conv_id", *(F.array_join(F.col(f"all.{c}"), "").alias(c) for c in ("roles", "faults")))


def conversation_edits(turns: DataFrame) -> DataFrame:
    """What is wrong in each conversation, and the cheapest edits that mend it.

    A turn's first fault counts: blank text, role and text of an earlier turn (duplicate), or a
    text without ``.``, ``!`` or ``?`` at its end (truncated).  Turns are taken in the order of
    ``turn``, nulls first, then role.  Keeping costs 0, another role 1, deleting 2, inserting 5,
    and not deleting a truncated turn 5 more; blank and duplicate turns must be deleted.

    Returns conv_id; blank, duplicate, truncated; illegal, neighbouring turns whose roles may
    not follow each other; cost; and audit, a letter for each edit (Delete, Insert, Keep,
    Rerole), the alphabetically first of the cheapest.  A null role or text counts as a space,
    and turns without conv_id as one conversation.
    """
    schema = turns.select("conv_id").schema
    for name in ("blank", "duplicate", "truncated", "illegal", "cost"):
        schema = schema.add(name, "long")

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for roles, faults in zip(batch.column("roles").to_pylist(), batch.column("faults").to_pylist()):
                legal = len(re.findall("(?=su|ua|au)", roles))
                rows.append((*map(faults.count, (BLANK, DUPLICATE, TRUNCATED)), len(roles) - 1 - legal, *cheapest_edits(roles, faults)))
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *(pa.array(c, pa.int64()) for c in columns[:5]),
                                              pa.array(columns[5], pa.string())], names=schema.names)

    return _letters(turns).mapInArrow(edit, schema.add("audit", "string"))


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns of each conversation after its ``audit``, in order within each partition.

    Returns conv_id, edit, turn, role and text; deleted turns are there as well, with edit D.
    Every conversation lies in one partition; a task reads it turn by turn.
    """
    text = _filled(turns).withColumn("digest", F.unhex(F.md5("text"))).withColumn("own", F.lit(True))
    kind = turns.schema["turn"].dataType
    audits = edits.select("conv_id", F.lit(None).cast(kind).alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"),
                          F.lit(None).cast("binary").alias("digest"), F.lit(False).alias("own"))
    ordered = (text.unionByName(audits).repartition("conv_id").sortWithinPartitions("conv_id", "own", *_place())
               .select("conv_id", "turn", "role", "text", "own"))
    schema = turns.select("conv_id").schema.add("edit", "string").add("turn", kind).add("role", "string").add("text", "string")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written, conv, audit, at, state = [], None, "", 0, NOTHING

        def inserted() -> None:
            nonlocal at, state
            while at < len(audit) and audit[at] == INSERT:
                at, state = at + 1, ANSWER[state]
                written.append((conv, INSERT, None, SPEAKERS[state], ""))

        def batch_of(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

        arrow = None
        for batch in batches:
            given = batch.schema
            arrow = arrow or pa.schema([given.field("conv_id"), pa.field("edit", pa.string()), given.field("turn"),
                                        pa.field("role", pa.string()), pa.field("text", pa.string())])
            for own_conv, turn, role, text, own in zip(*(c.to_pylist() for c in batch.columns)):
                if not own:
                    conv, audit, at, state = own_conv, text, 0, NOTHING
                    inserted()
                    continue
                edit, at = audit[at], at + 1
                if edit == REROLE:
                    state = ANSWER[state]
                    role = SPEAKERS[state]
                elif edit == KEEP:
                    state = _after(role[0], state)
                written.append((conv, edit, turn, role, text))
                inserted()
                if len(written) >= WRITTEN:
                    yield batch_of(written)
                    written.clear()
        if written:
            yield batch_of(written)

    return ordered.mapInArrow(apply, schema)


def text_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of ``role:text`` of each conversation's turns but deleted ones, joined by line feeds.

    ``turns`` must come from ``repaired_turns``, whose order is used as it is.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, text, empty, kind = None, None, True, None
        for batch in batches:
            done = []
            kind = batch.schema.field("conv_id").type
            for own, edit, role, line in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "edit", "role", "text"))):
                if text is None or own != conv:
                    if text is not None:
                        done.append((conv, text.hexdigest()))
                    conv, text, empty = own, hashlib.sha256(), True
                if edit != DELETE:
                    text.update(f"{'' if empty else chr(10)}{role}:{line}".encode())
                    empty = False
            if done:
                yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done])], names=names)
        if text is not None:
            yield pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([text.hexdigest()])], names=names)

    schema = turns.select("conv_id").schema.add("repaired_sha256", "string")
    names = schema.names
    return turns.select("conv_id", "edit", "role", "text").mapInArrow(digest, schema)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and digest of the repaired text for each conv_id of ``conversations``.

    Besides the columns of ``conversation_edits`` it has gaps, how many numbers are missing among a
    conversation's turns, and repaired_sha256.  A conversation without turns has zeros, no
    edits and the digest of an empty text.
    """
    edits = stored(conversation_edits(turns), "edits")
    digests = text_digests(repaired_turns(turns, edits))
    gaps = turns.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    figures = conversations.select("conv_id", F.lit(True).alias("asked"))
    for part in (gaps, edits, digests):
        figures = figures.unionByName(part, allowMissingColumns=True)
    nothing = hashlib.sha256().hexdigest()
    return (figures.groupBy("conv_id").agg(*(F.max(c).alias(c) for c in figures.columns[1:])).where("asked")
            .select("conv_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                    F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.lit(nothing)).alias("repaired_sha256")))

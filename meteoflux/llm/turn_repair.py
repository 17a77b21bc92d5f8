"""Repair conversations whose turns are blank, repeated, missing or of the wrong role.

A repaired conversation is a system turn, if it starts with one, and then pairs of a user and an
assistant turn. The edits are found by weighted interval parsing. The grammar is in Chomsky normal
form: a symbol stands for the way from one state of the conversation to another, and its only rules
join two ways that meet. A span of turns has one cell for each symbol, with the cheapest edits that
derive it; one turn's cells are closed under insertion before and after it. Spans are joined bottom
up, from one turn to 2, 4, 8 and so on. As all ways through a state can be cut there, every cut of a
span gives the same cells, so one is enough and long conversations take little more than their turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from meteoflux.llm.batches import map_batches
from meteoflux.llm.staging import staged

# States: nothing yet, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# The state after a turn whose role has this initial.
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT,
        (ASSISTANT, "u"): USER}
COMPLETE = (START, ASSISTANT)
ROLES = ("user", "assistant")
IN_ORDER = ("su", "ua", "au")
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1

# Turn numbers that make one span for a task; a longer conversation is parsed by several tasks.
SPAN_TURNS = 1_024
SPACES = r"[\x20\x09-\x0D]"
SPAN_KEYS = ["conv_id", "span"]
ORDER = ["turn", "role", "text"]

# Cells of a span: per state before it, the states that may follow with (cost, edits).
Cells = tuple[dict[int, tuple[int, str]], ...]


def joined(left: Cells, right: Cells) -> Cells:
    """The cells of two adjacent spans together. Of equally cheap edits, the first in ASCII order
    stays; equally cheap edits of one span never begin with each other, so that holds for parts."""
    cells: Cells = ({}, {}, {}, {})
    for before, ways in enumerate(left):
        best = cells[before]
        for between, (cost, edits) in ways.items():
            for after, (more, then) in right[between].items():
                way = (cost + more, edits + then)
                if after not in best or way < best[after]:
                    best[after] = way
    return cells


def all_joined(spans: list[Cells]) -> Cells:
    """Join adjacent spans bottom up until one is left."""
    while len(spans) > 1:
        pairs = [joined(a, b) for a, b in zip(spans[::2], spans[1::2])]
        spans = pairs + spans[len(pairs) * 2:]
    return spans[0] if spans else UNCHANGED


UNCHANGED: Cells = tuple({state: (0, "")} for state in range(4))
_ONE_INSERTED: Cells = tuple(
    {state: (0, "")} | {after: (INSERT, "I") for (before, initial), after in NEXT.items()
                        if before == state and initial != "s"} for state in range(4))
# Nothing or any number of turns inserted; no two states are more than two turns apart.
INSERTED = joined(_ONE_INSERTED, _ONE_INSERTED)


@lru_cache(maxsize=4096)
def turn_cells(initial: str, fault: str | None) -> Cells:
    """The cells of one turn, by the initial of its role and its first fault."""
    cells: Cells = tuple({state: (DELETE, "D")} for state in range(4))
    if fault not in ("blank", "duplicate"):
        extra = CUT_OFF if fault == "truncated" else 0
        for (before, wanted), after in NEXT.items():
            if wanted == initial:
                cells[before][after] = (extra, "K")
            elif wanted != "s":
                cells[before][after] = (REROLE + extra, "R")
    return joined(joined(INSERTED, cells), INSERTED)


def repeated(cells: Cells, times: int) -> Cells:
    """The cells of `times` equal spans in a row."""
    result = UNCHANGED
    while times:
        if times % 2:
            result = joined(result, cells)
        cells, times = joined(cells, cells) if times > 1 else cells, times // 2
    return result


def with_faults(turns: DataFrame) -> DataFrame:
    """conv_id, span, turn, role, text, copies and fault: one row for equal rows of `turns`.

    The fault is `blank` (nothing but white space), `duplicate` (role and text came earlier in the
    conversation), `truncated` (the last sign is no `.`, `!` or `?`) or null, the first that holds.
    Further copies of a row are duplicates, unless they are blank.
    """
    text = F.coalesce("text", F.lit(""))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce(
        "role", F.lit("")).alias("role"), text.alias("text")) \
        .groupBy("conv_id", *ORDER).agg(F.count(F.lit(1)).alias("copies")) \
        .withColumn("said", F.struct("conv_id", "role", F.md5(F.col("text").cast("binary"))))
    said_again = rows.groupBy("said").agg(F.min(F.struct("turn")).alias("first"),
                                          F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    rows = rows.join(said_again, "said", "left")
    fault = F.when(~F.col("text").rlike(SPACES.replace("[", "[^")), "blank") \
        .when(F.struct("turn") > F.col("first"), "duplicate") \
        .when(~F.col("text").rlike(rf"[.!?]{SPACES}*\z"), "truncated")
    return rows.select("conv_id", F.floor(F.col("turn") / SPAN_TURNS).alias("span"), *ORDER,
                       "copies", fault.alias("fault"))


CELL = pa.struct([("before", pa.int8()), ("after", pa.int8()), ("cost", pa.int64()),
                  ("edits", pa.string())])
SPANS = pa.schema([("conv_id", pa.int64()), ("span", pa.int64()), ("turns", pa.int64()),
                   ("illegal", pa.int64()), ("first", pa.string()), ("last", pa.string()),
                   ("cells", pa.list_(CELL))])
PART = pa.struct([("span", pa.int64()), ("edits", pa.string()), ("spoken", pa.int64())])
CHOSEN = pa.schema([("conv_id", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()),
                    ("illegal", pa.int64()), ("parts", pa.list_(PART))])
REPAIRED = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()),
                      ("role", pa.string()), ("text", pa.string())])


def parse_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
    """From sorted turns (conv_id, span, initial, fault, copies), the cells of each span."""
    for (conv, span), turns in groupby(rows, key=lambda row: row[:2]):
        leaves, count, illegal, first, last = [], 0, 0, None, None
        for _, _, initial, fault, copies in turns:
            leaves.append(turn_cells(initial, fault))
            if copies > 1:
                again = turn_cells(initial, fault if fault == "blank" else "duplicate")
                leaves.append(repeated(again, copies - 1))
            illegal += copies - 1 + (last is not None and last + initial not in IN_ORDER)
            first, last = initial if first is None else first, initial
            count += copies
        yield conv, span, count, illegal, first, last, [
            {"before": before, "after": after, "cost": cost, "edits": edits}
            for before, ways in enumerate(all_joined(leaves))
            for after, (cost, edits) in ways.items()]


def choose_edits(rows: Iterator[tuple]) -> Iterator[tuple]:
    """From each conversation's spans in order, its cheapest edits, in total and for each span."""
    for conv, spans in rows:
        parsed = []
        for span in spans:
            parsed.append(({}, {}, {}, {}))
            for c in span["cells"]:
                parsed[-1][c["before"]][c["after"]] = (c["cost"], c["edits"])
        ways = all_joined(parsed)[START]
        cost, edits = min(ways[state] for state in COMPLETE if state in ways)
        illegal = sum(s["illegal"] for s in spans) + sum(
            a["last"] + b["first"] not in IN_ORDER for a, b in zip(spans, spans[1:]))
        # Every turn has one edit that is no insertion. Those between two spans go to the later.
        turn_ends = np.flatnonzero(np.frombuffer(edits.encode(), np.uint8) != ord("I")) + 1
        cuts = [0, *turn_ends[np.cumsum([s["turns"] for s in spans[:-1]], dtype=int) - 1].tolist(),
                len(edits)]
        parts, spoken = [], 0
        for span, a, b in zip(spans, cuts, cuts[1:]):
            parts.append({"span": span["span"], "edits": edits[a:b], "spoken": spoken})
            spoken += b - a - edits.count("D", a, b)
        yield conv, cost, edits, illegal, parts


def apply_edits(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The turns that stay, from rows (conv_id, span, edits, spoken, system, role, text, copies): a
    span's edits come first, then its turns in order."""
    for (conv, _), members in groupby(rows, key=lambda row: row[:2]):
        _, _, edits, place, system, *_ = next(members)
        at = 0

        def insertions(at: int, place: int) -> Iterator[tuple]:
            while edits[at:at + 1] == "I":
                yield conv, place, "I", ROLES[(place - system) % 2], ""
                at, place = at + 1, place + 1

        for *_, role, text, copies in members:
            for _ in range(copies):
                for row in insertions(at, place):
                    yield row
                    at, place = at + 1, place + 1
                if edits[at] != "D":
                    yield conv, place, edits[at], role if edits[at] == "K" else \
                        ROLES[(place - system) % 2], text
                    place += 1
                at += 1
        yield from insertions(at, place)


def streamed(df: DataFrame, step: Callable[[Iterator[tuple]], Iterator[tuple]],
             schema: pa.Schema) -> DataFrame:
    """What `step` makes of the rows of each partition, read and written in batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches
                for row in zip(*(column.to_pylist() for column in batch.columns)))
        held, chars = [], 0
        for row in step(rows):
            held.append(row)
            chars += sum(len(x) for x in row if isinstance(x, str))
            if len(held) == 4_000 or chars > 4 << 20:
                yield to_batch(held, schema)
                held, chars = [], 0
        if held:
            yield to_batch(held, schema)

    return map_batches(df, run, from_arrow_schema(schema))


def to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column, field.type) for column, field in zip(
        zip(*rows), schema)], schema)


def find_repairs(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation, from the rows of `with_faults`.

    One row each: conv_id, gaps (turn numbers missing between the first and the last), blank,
    duplicate and truncated (turns with that first fault), illegal (neighbours out of order), cost,
    audit (the edits: K keep, R other role, D delete, I insert) and parts (the edits of each span).
    """
    ordered = turns.repartition(*SPAN_KEYS).sortWithinPartitions(*SPAN_KEYS, *ORDER)
    spans = streamed(ordered.select(*SPAN_KEYS, F.substring("role", 1, 1), "fault", "copies"),
                     parse_spans, SPANS)
    chosen = streamed(spans.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        *[name for name in SPANS.names if name != "conv_id"])))), choose_edits, CHOSEN)
    again = F.when(F.col("fault").isNull() | (F.col("fault") != "blank"), F.col("copies") - 1)
    counts = turns.groupBy(F.col("conv_id").alias("id")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
        .alias("gaps"),
        F.sum(F.when(F.col("fault") == "blank", F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.coalesce(again, F.lit(0)) + (F.coalesce("fault", F.lit("")) == "duplicate")
              .cast("long")).alias("duplicate"),
        F.count_if(F.col("fault") == "truncated").alias("truncated"))
    return counts.join(chosen, F.col("id").eqNullSafe(F.col("conv_id"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        "parts")


def repair_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, place (from 0), edit, role and text.

    `turns` are rows of `with_faults`, `repairs` those that `find_repairs` gives for them.
    """
    spoken = F.length(F.replace("audit", F.lit("D"), F.lit("")))
    edits = repairs.select("conv_id", F.explode("parts").alias("part"), (spoken % 2).alias("system")) \
        .select("conv_id", "part.*", "system", F.lit(0).alias("kind"))
    rows = edits.unionByName(turns.drop("fault").withColumn("kind", F.lit(1)),
                             allowMissingColumns=True)
    ordered = rows.repartition(*SPAN_KEYS).sortWithinPartitions(*SPAN_KEYS, "kind", *ORDER)
    return streamed(ordered.select(*SPAN_KEYS, "edits", "spoken", "system", "role", "text", "copies"),
                    apply_edits, REPAIRED)


def digest_turns(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The SHA-256 of each conversation's lines `role:text`, read turn by turn."""
    for conv, turns in groupby(rows, key=lambda row: row[0]):
        digest = hashlib.sha256()
        for i, (_, role, text) in enumerate(turns):
            digest.update(f"{chr(10) if i else ''}{role}:{text}".encode())
        yield conv, digest.hexdigest()


def repair_report(turns: DataFrame) -> DataFrame:
    """Repair every conversation of `turns` (conv_id, turn, role, text) and digest the result.

    Returns the columns of `find_repairs` but parts, and repaired_sha256, the digest of the lines
    `role:text`. Turns are ordered by number (nulls first), then role and text. A null role or text
    is empty, rows without a conv_id are one conversation, further columns are ignored. No texts
    are held together: a task holds one turn at a time, and the edits of one conversation.
    """
    judged = staged(with_faults(turns), "judged-turns")
    repairs = staged(find_repairs(judged), "turn-repairs")
    spoken = repair_turns(judged, repairs).repartition("conv_id") \
        .sortWithinPartitions("conv_id", "place").select("conv_id", "role", "text")
    digests = streamed(spoken, digest_turns, pa.schema([("id", pa.int64()),
                                                        ("repaired_sha256", pa.string())]))
    nothing = F.lit(hashlib.sha256().hexdigest())
    return repairs.drop("parts").join(digests, F.col("conv_id").eqNullSafe(F.col("id")), "left") \
        .drop("id").withColumn("repaired_sha256", F.coalesce("repaired_sha256", nothing))

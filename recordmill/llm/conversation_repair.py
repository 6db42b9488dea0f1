"""Repair the turn structure of damaged conversations at the lowest cost.

A conversation should read ``(system? (user assistant)+)?``. The repair is the
lightest derivation of that grammar: an item states how many rows are used and
which role may follow, and every edit is a deduction that leads from one item to
the next. Items leave the agenda in order of (cost, audit), where the audit is the
string of the edits' initials. An edit only adds to both, so the first time an item
leaves the agenda its repair is the best one, and the search ends with the goal.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SPACE_CHARS = " \t\n\x0b\x0c\r"
# What may follow: state -> {role initial: next state}. A conversation may end in states 0 and 3.
FOLLOW = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
COMPLETE = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
LEGAL_PAIRS = {"su", "ua", "au"}
SEGMENT = 256  # rows that one agenda covers; its finished items start the next one

RESULT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "messages array<struct<role:string,text:string>>")


def _deductions(state: int, row: tuple[str, str] | None) -> Iterator[tuple[int, str, int, int]]:
    """The edits open to an item: (cost, initial, rows used, next state)."""
    for role in FOLLOW[state].keys() & ROLES.keys():
        yield INSERT, "I", 0, FOLLOW[state][role]
    if row is None:
        return
    initial, fault = row
    yield DELETE, "D", 1, state
    if fault in ("blank", "duplicate"):
        return
    extra = TRUNCATED if fault == "truncated" else 0
    if initial in FOLLOW[state]:
        yield extra, "K", 1, FOLLOW[state][initial]
    for role in FOLLOW[state].keys() & ROLES.keys():
        yield REROLE + extra, "R", 1, FOLLOW[state][role]


@lru_cache(maxsize=50_000)
def _segment(start: tuple[tuple[int, int], ...], rows: tuple[tuple[str, str], ...],
             last: bool) -> list[tuple[int, int, str, int]]:
    """Run the agenda over some rows, from the items ``(cost, state)`` in ``start``, which are sorted by audit.

    Returns (cost, place in ``start``, audit, state) of the goal if these are the
    ``last`` rows, else of every item that has just used the final row.
    """
    agenda = [(cost, place, "", 0, state) for place, (cost, state) in enumerate(start)]
    heapq.heapify(agenda)
    done, finished = set(), []
    while agenda:
        cost, place, audit, used, state = heapq.heappop(agenda)
        if (used, state) in done:
            continue
        done.add((used, state))
        if used == len(rows):
            if not last:
                finished.append((cost, place, audit, state))
                continue
            if state in COMPLETE:
                return [(cost, place, audit, state)]
        for added, edit, step, target in _deductions(state, rows[used] if used < len(rows) else None):
            heapq.heappush(agenda, (cost + added, place, audit + edit, used + step, target))
    return finished


def lightest_repair(rows: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and audit of the best repair of rows given as (role initial, fault); ties go to the ASCII-least audit.

    Long conversations are searched in segments. Two audits that have used the same
    rows are never prefixes of each other when a segment ends, so their order there
    decides all later ties, and time and memory grow with the number of rows.
    """
    start, trails = ((0, 0),), [None]
    for begin in range(0, max(len(rows), 1), SEGMENT):
        last = begin + SEGMENT >= len(rows)
        found = _segment(start, tuple(rows[begin:begin + SEGMENT]), last)
        found = sorted(found, key=lambda item: item[1:3])  # by audit
        trails = [(trails[place], audit) for _, place, audit, _ in found]
        start = tuple((cost, state) for cost, _, _, state in found)
    parts, trail = [], trails[0]
    while trail is not None:
        trail, audit = trail
        parts.append(audit)
    return start[0][0], "".join(reversed(parts))


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of every (role, text): blank, duplicate, truncated or none ('')."""
    seen, out = set(), []
    for role, text in turns:
        body = text.rstrip(SPACE_CHARS)
        if not body:
            out.append("blank")
        elif (role, text) in seen:
            out.append("duplicate")
        else:
            out.append("" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def apply_audit(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The repaired (role, text) rows that an audit describes."""
    state, rows, out = 0, iter(turns), []
    for edit in audit:
        role, text = next(rows) if edit != "I" else ("", "")
        if edit == "D":
            continue
        if edit != "K":
            role = next(ROLES[r] for r in FOLLOW[state] if r in ROLES)
        state = FOLLOW[state][role[:1]]
        out.append((role, text))
    return out


def repair_conversations(df: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and the repaired ``messages``.

    ``df`` has ``key``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Rows are taken by turn, null turns first; rows of one turn by role, then text.
    A null role or text counts as one space, so such a role is never legal and such
    a text is blank. ``gaps`` counts the turn numbers missing between the first and
    the last. ``blank``, ``duplicate`` and ``truncated`` count rows by their first
    fault, and ``illegal`` neighbours whose roles may not follow each other. Rows
    with a null key form a conversation of their own; an empty table gives no rows.

    A conversation becomes one row, as training on it needs, so it has to fit in a task.
    """
    one_space = F.lit(" ")
    turns = df.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(
        F.col("turn").cast("long").alias("turn"), F.coalesce(F.col("role").cast("string"), one_space).alias("role"),
        F.coalesce(F.col("text").cast("string"), one_space).alias("text")))).alias("turns"))
    schema = StructType([*df.select(key).schema.fields, *StructType.fromDDL(RESULT).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        message = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        types = [pa.int64()] * 6 + [pa.string(), message]
        for batch in batches:
            out = []
            for listed in batch.column("turns").to_pylist():
                rows = [(t["role"], t["text"]) for t in listed]
                numbers = {t["turn"] for t in listed} - {None}
                found = faults(rows)
                cost, audit = lightest_repair([(role[:1], fault) for (role, _), fault in zip(rows, found)])
                out.append((max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                            found.count("blank"), found.count("duplicate"), found.count("truncated"),
                            sum(a[:1] + b[:1] not in LEGAL_PAIRS for (a, _), (b, _) in zip(rows, rows[1:])), cost, audit,
                            [{"role": role, "text": text} for role, text in apply_audit(rows, audit)]))
            columns = zip(*out) if out else [[] for _ in types]
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), *[pa.array(list(c), t) for c, t in zip(columns, types)]], schema.names)

    return turns.mapInArrow(run, schema)

"""Repair of damaged conversations with the fewest changes.

A conversation should have the role initials (s?(ua)+)?: perhaps a system
turn, then user and assistant in turn. For each length that this grammar
allows there is one target string. Wagner-Fischer alignment finds the cheapest edits
from the turns to a target; Ukkonen's band leaves out cells that cannot beat
the best length so far; and the edits traced back, one letter each, decide
between equal costs. Long conversations are aligned in stretches, one for each
state of the grammar at either end, and the stretches joined.

Spark numbers the turns and finds their faults wherever they lie, so that a
conversation of any size spreads over tasks. Only its edit letters and a small
code for each turn meet in one task, never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from carestar.operators.positions import number_in_group

#: White space as text rules of this module know it.
_SPACE = r"\x20\x09-\x0D"
FINE, TRUNCATED, DUPLICATE, BLANK = range(4)
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
#: Turns that are aligned at once.
STRETCH = 48
#: States of the grammar: nothing yet, after a system, a user, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_ENDS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_ROLES = {"u": "user", "a": "assistant"}
_INFINITE = 1 << 60

Turn = tuple[str, int]


def align(turns: list[Turn], target: str, limit: int) -> tuple[int, str] | None:
    """Cost and edit letters of the cheapest way from turns (initial, fault) to the target's initials.

    Letters: Delete, Insert, Keep, Rerole; of equally cheap ones the
    ASCII-least. None if every way costs more than limit.
    """
    m, n = len(turns), len(target)
    deletions = (limit - INSERT_COST * (n - m)) // (DELETE_COST + INSERT_COST)  # more of them exceed the limit
    if deletions < max(0, m - n):
        return None
    cost = [[_INFINITE] * (n + 2) for _ in range(m + 2)]

    def steps(i: int, j: int) -> Iterator[tuple[str, int, int, int]]:
        if i < m:
            yield "D", cost[i + 1][j] + DELETE_COST, i + 1, j
        if j < n and target[j] != "s":
            yield "I", cost[i][j + 1] + INSERT_COST, i, j + 1
        if i < m and j < n and turns[i][1] < DUPLICATE:
            rest = cost[i + 1][j + 1] + TRUNCATED_COST * (turns[i][1] == TRUNCATED)
            if turns[i][0] == target[j]:
                yield "K", rest, i + 1, j + 1
            elif target[j] != "s":
                yield "R", rest + REROLE_COST, i + 1, j + 1

    cost[m][n] = 0
    for i in range(m, -1, -1):
        for j in range(min(n, i + n - m + deletions), max(0, i - deletions) - 1, -1):
            if i < m or j < n:
                cost[i][j] = min((c for _, c, _, _ in steps(i, j)), default=_INFINITE)
    if cost[0][0] > limit:
        return None
    letters, i, j = [], 0, 0
    while i < m or j < n:
        letter, _, i, j = next(step for step in steps(i, j) if step[1] == cost[i][j])
        letters.append(letter)
    return cost[0][0], "".join(letters)


def targets(state: int, length: int) -> list[str]:
    """What the grammar allows as the next `length` initials after a state."""
    pairs = "ua" * (length // 2 + 1)
    if state == USER:
        return [pairs[1:length + 1]]
    return [pairs[:length]] + (["s" + pairs[:length - 1]] if state == START and length else [])


def align_stretch(turns: list[Turn], state: int, ends: set[int]) -> dict[int, tuple[int, str]]:
    """The cheapest edits from a state to each of the end states, over targets of every feasible length."""
    best: dict[int, tuple[int, str]] = {}
    stay = sum(fault < DUPLICATE for _, fault in turns)

    def try_length(length: int) -> None:
        for target in targets(state, length):
            end = _ENDS[target[-1]] if target else state
            if end in ends:
                incumbent = best[end][0] if end in best else DELETE_COST * len(turns) + INSERT_COST * length
                found = align(turns, target, incumbent)
                if found and (end not in best or found < best[end]):
                    best[end] = found

    away, far = 0, ends & {USER, ASSISTANT}  # the other two are reached by the lengths 0 and 1 alone
    while (DELETE_COST * (len(turns) - stay) + min(DELETE_COST, INSERT_COST) * away
           <= max(best[end][0] if end in best else _INFINITE for end in far)):
        for length in {stay - away, stay + away}:
            if length > 1:
                try_length(length)
        away += 1
    try_length(0)
    try_length(1)
    return best


def cheapest_repair(turns: list[Turn]) -> tuple[int, str, str]:
    """Cost, edit letters and resulting role initials of a conversation's repair."""
    paths = {START: (0, "")}
    for at in range(0, len(turns), STRETCH):
        ends = {START, ASSISTANT} if at + STRETCH >= len(turns) else {START, SYSTEM, USER, ASSISTANT}
        longer: dict[int, tuple[int, str]] = {}
        for state, (cost, letters) in paths.items():
            reachable = ends if state == START else ends - {START} if state == SYSTEM else ends - {START, SYSTEM}
            for end, (more, new) in align_stretch(turns[at:at + STRETCH], state, reachable).items():
                longer[end] = min(longer.get(end, (_INFINITE, "")), (cost + more, letters + new))
        paths = longer
    cost, letters = min(paths[end] for end in paths if end in (START, ASSISTANT))
    length = len(letters) - letters.count("D")
    return cost, letters, ("s" if length % 2 else "") + "ua" * (length // 2)


def find_faults(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role and text with each turn's place (from 1), the turn before it and its first fault.

    Turns follow each other by turn (NULL first), then role and text. A NULL
    role or text counts as one space, and NULL ids are one conversation.
    Faults: BLANK (white space only), DUPLICATE (role and text occurred
    earlier), TRUNCATED (no . ! or ? at the end). Columns besides these four
    are not read; an empty table gives an empty one.
    """
    rows = turns.select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("_conversation"), "conv_id", "turn",
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
        F.struct(F.coalesce("role", F.lit(" ")).alias("role"), "turn").alias("_own"))
    placed = number_in_group(rows, "_conversation", ["turn", "role", "text"], "place", "_own", "previous")
    first = (placed.groupBy("_conversation", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"))
             .select("_conversation", "place", F.lit(True).alias("_first")))
    fault = (F.when(~F.col("text").rlike(f"[^{_SPACE}]"), BLANK).when(F.col("_first").isNull(), DUPLICATE)
             .when(~F.col("text").rlike(rf"[.!?][{_SPACE}]*\z"), TRUNCATED).otherwise(FINE))
    return placed.join(first, ["_conversation", "place"], "left").withColumn("fault", fault).drop("_own", "_first")


def plan_repairs(faults: DataFrame) -> DataFrame:
    """One row per conversation of find_faults: what is wrong with it and its cheapest repair.

    gaps: turn numbers missing between the least and the greatest; blank,
    duplicate, truncated: turns by first fault; illegal: neighbours whose
    roles may not follow each other; cost and audit: of the edits; steps: the
    repaired turns, each with its place (NULL if inserted) and its new role
    (NULL if kept).
    """
    initial, before = F.substring("role", 1, 1), F.substring("previous.role", 1, 1)
    new_turn = F.col("turn").isNotNull() & ~F.coalesce(F.col("turn") == F.col("previous.turn"), F.lit(False))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise(F.lit("-"))
    grouped = faults.groupBy("_conversation").agg(
        F.first("conv_id").alias("conv_id"),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if(new_turn), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(name)
          for name, fault in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))),
        F.count_if(F.col("previous").isNotNull() & ~F.concat(before, initial).isin("su", "ua", "au")).alias("illegal"),
        F.array_sort(F.collect_list(F.struct("place", known.alias("initial"), "fault"))).alias("turns"))

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            costs, audits, steps = [], [], []
            for turns in batch.column("turns").to_pylist():
                cost, letters, roles = cheapest_repair([(t["initial"], t["fault"]) for t in turns])
                own, role, kept = iter(turns), iter(roles), []
                for letter in letters:
                    turn = next(own) if letter != "I" else None
                    if letter != "D":
                        new = next(role)
                        kept.append({"place": turn and turn["place"], "role": None if letter == "K" else _ROLES[new]})
                costs.append(cost)
                audits.append(letters)
                steps.append(kept)
            rest = [batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays(
                [*rest, pa.array(costs, pa.int64()), pa.array(audits, pa.string()), pa.array(steps, step_type)],
                [*names, "cost", "audit", "steps"])

    names = [name for name in grouped.columns if name != "turns"]
    step_type = pa.list_(pa.struct([("place", pa.int64()), ("role", pa.string())]))
    given = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in grouped.schema if field.name != "turns")
    return grouped.mapInArrow(repaired, f"{given}, cost long, audit string, steps array<struct<place:long,role:string>>")


def repaired_turns(faults: DataFrame, plans: DataFrame) -> DataFrame:
    """The conversations after their repair: _conversation, conv_id, step (from 0), role and text; inserted turns have no text."""
    steps = plans.select("_conversation", "conv_id", F.posexplode("steps").alias("step", "new")).select(
        "_conversation", "conv_id", "step", F.col("new.place").alias("place"), F.col("new.role").alias("new_role"))
    own = faults.select("_conversation", "place", "role", "text")
    return steps.join(own, ["_conversation", "place"], "left").select(
        "_conversation", "conv_id", "step", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """_conversation and sha256 of its repaired turns, each as role:text, joined by line breaks; read one turn at a time."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for key, line in zip(batch.column("_conversation").to_pylist(), batch.column("line").to_pylist()):
                if key != current:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = key, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.encode())
            yield _digest_rows(done)
        if digest:
            yield _digest_rows([(current, digest.hexdigest())])

    lines = turns.select("_conversation", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    return (lines.repartition("_conversation").sortWithinPartitions("_conversation", "step")
            .mapInArrow(digests, "_conversation string, sha256 string"))


def _digest_rows(rows: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], pa.string()) for k in range(2)], ["_conversation", "sha256"])


def repair_report(turns: DataFrame) -> DataFrame:
    """plan_repairs of the turns, without steps, and repaired_sha256, the digest of each repaired conversation."""
    faults = find_faults(turns).checkpoint()
    plans = plan_repairs(faults).checkpoint()
    digests = conversation_digests(repaired_turns(faults, plans))
    nothing = hashlib.sha256(b"").hexdigest()
    return plans.join(digests, "_conversation", "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("sha256", F.lit(nothing)).alias("repaired_sha256"))

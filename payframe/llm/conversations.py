"""Repair of damaged conversations at the least cost.

A sound conversation is empty, or pairs of user and assistant turns with at most one system
turn in front.  Every turn can be kept (K), given the role that is due (R) or deleted (D),
and turns without text can be inserted (I).  Of the cheapest repairs, the one whose letters
come first in ASCII order is chosen; the letters are the conversation's audit.

The search is a depth-first branch and bound over an explicit stack.  A node is a turn and
the role before it.  Bounds on the cost of the rest, found from the last turn backwards, rule
out all that cannot beat the best repair known; and of the prefixes that lead to one node,
only the best so far is followed.

Long conversations are searched in segments: first, in parallel, the best edits of each
segment for every role before and after it, then the best sequence of these.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payframe.operators.numbering import number_rows
from payframe.session import Scratch
from payframe.sources.tables import table_path

#: Costs of edits, and what a turn costs that breaks off and still stays.
REROLE, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5
#: Turns searched at once.
SEGMENT_TURNS = 1000
#: What comes before a turn.  After anything but a user a user is due.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
DUE = (USER, USER, ASSISTANT, USER)
ROLES = (None, "system", "user", "assistant")
_SPACE = " \t\n\x0b\x0c\r"

#: For each state before a step: (cost, letters, state behind it) of all that can be done.
Layer = Sequence[Sequence[tuple[int, str, int]]]
#: Closes a conversation: what must be inserted to make its last pair whole.
CLOSING: Layer = [[(0, "", ASSISTANT)], [(2 * INSERT, "II", ASSISTANT)], [(INSERT, "I", ASSISTANT)], [(0, "", ASSISTANT)]]


@functools.cache
def turn_edits(initial: str, fault: str) -> Layer:
    """Edits of a turn by its role's initial and its fault (b, d, t or -).

    As D comes before I, deletions come before insertions; so a turn is inserted right in
    front of one that stays, or at the end.
    """
    layer = []
    for state in range(4):
        edits = [(DELETE, "D", state)]
        for letters, at in (("", state), ("I", DUE[state])) if fault in "t-" else ():
            cost = INSERT * len(letters) + BROKEN_OFF * (fault == "t")
            if initial == "s" and at == NOTHING:
                edits.append((cost, letters + "K", SYSTEM))
            elif initial == ROLES[DUE[at]][0]:
                edits.append((cost, letters + "K", DUE[at]))
            edits.append((cost + REROLE, letters + "R", DUE[at]))
        layer.append(edits)
    return layer


def least_costs(layers: Sequence[Layer], goal: int) -> list[list[float]]:
    """Lower bounds on the cost from each state before each layer to ``goal`` behind the last."""
    bounds = [[0.0 if state == goal else math.inf for state in range(4)]]
    for layer in reversed(layers):
        bounds.append([min((cost + bounds[-1][to] for cost, _, to in edits), default=math.inf) for edits in layer])
    return bounds[::-1]


def best_edits(layers: Sequence[Layer], start: int, goal: int) -> tuple[float, str]:
    """Least (cost, letters) of a way through all layers; the cost is infinite if there is none."""
    bounds = least_costs(layers, goal)
    best = (math.inf, "")
    followed: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, "", 0, start)]
    while stack:
        cost, letters, i, state = stack.pop()
        total = cost + bounds[i][state]
        if total == math.inf or (total, letters) > (best[0], best[1][: len(letters)]):
            continue
        if (i, state) in followed and followed[i, state] <= (cost, letters):
            continue
        followed[i, state] = (cost, letters)
        if i == len(layers):
            best = (cost, letters)
            continue
        ahead = bounds[i + 1]
        edits = sorted(layers[i][state], key=lambda e: (e[0] + ahead[e[2]], e[1]), reverse=True)
        stack += [(cost + more, letters + added, i + 1, to) for more, added, to in edits]
    return best


@functools.lru_cache(maxsize=50_000)
def segment_options(codes: str, first: bool) -> list[dict]:
    """Best edits of a segment for each state before and behind it; two letters per turn."""
    layers = [turn_edits(codes[i], codes[i + 1]) for i in range(0, len(codes), 2)]
    found = []
    for start in (NOTHING,) if first else range(4):
        for stop in range(4):
            cost, letters = best_edits(layers, start, stop)
            if cost < math.inf:
                found.append({"start": start, "stop": stop, "cost": int(cost), "letters": letters})
    return found


def join_segments(segments: list[list[dict]]) -> tuple[int, list[dict]]:
    """Cost and chosen option of each segment, and of the closing, for the best repair of all."""
    closing = [{"start": s, "stop": to, "cost": c, "letters": added} for s, edits in enumerate(CLOSING) for c, added, to in edits]
    layers, orders = [], []
    for options in [*segments, closing]:
        # One character stands for an option, in the order of the options' letters.
        order = sorted(options, key=lambda o: o["letters"])
        layers.append([[(o["cost"], chr(i), o["stop"]) for i, o in enumerate(order) if o["start"] == s] for s in range(4)])
        orders.append(order)
    cost, choice = best_edits(layers, NOTHING, ASSISTANT)
    return int(cost), [order[ord(c)] for order, c in zip(orders, choice)]


def illegal_pairs(initials: str) -> int:
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def edited_turns(letters: str, codes: str, state: int) -> Iterator[tuple[int, str, str | None]]:
    """(turn of the segment, letter, new role or None for its own) of every turn that stays or is new."""
    turn = 0
    for letter in letters:
        if letter == "K" and state == NOTHING and codes[2 * turn] == "s":
            state = SYSTEM
        elif letter != "D":
            state = DUE[state]
        if letter != "D":
            yield turn, letter, None if letter == "K" else ROLES[state]
        turn += letter != "I"


def _map_rows(rows: DataFrame, make: Callable[[dict], Iterator[dict]], schema: str) -> DataFrame:
    """``make`` gives the result rows of a row; of these, the schema's columns are taken."""
    arrow = rows.sparkSession.createDataFrame([], schema).toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                found = [new for row in batch.slice(start, 200).to_pylist() for new in make(row)]
                yield pa.RecordBatch.from_pylist([{c: row[c] for c in arrow.names} for row in found], arrow)

    return rows.mapInArrow(run, schema)


def _turn_codes(role: Column, text: Column) -> tuple[Column, Column]:
    """Initial of a role (x if it is none of the three) and fault of a text (b, t or -)."""
    initial, end = F.left(role, F.lit(1)), F.right(F.rtrim(text, F.lit(_SPACE)), F.lit(1))
    fault = F.when(end == "", "b").when(~end.isin(".", "!", "?"), "t").otherwise("-")
    return F.when(initial.isin("s", "u", "a"), initial).otherwise("x"), fault


def repair_conversations(turns: DataFrame, segment_turns: int = SEGMENT_TURNS) -> tuple[DataFrame, DataFrame]:
    """Check and repair every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    The first result has a row per conversation: conv_id, gaps (turn numbers missing between
    the first and the last), blank, duplicate, truncated (turns by their first fault: no text,
    role and text as in an earlier turn, no full stop, exclamation or question mark at the
    end), illegal (neighbours whose roles do not follow each other), cost and audit.  The
    second has the repaired turns: conv_id, position (from 1), edit (K, R or I), turn, role
    and text.

    Turns are ordered by ``turn``, NULL first; those that share a number stay in stored order.
    Blank and repeated turns must go.  A NULL role or text counts as empty, and NULL conv_ids
    are one conversation.  An empty table gives two empty results.  Other columns are not read.
    """
    scratch = Scratch(turns.sparkSession, "conversations")
    rows = turns.select(
        F.struct("conv_id").alias("conv"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    ).withColumn("stored", F.monotonically_increasing_id())
    placed = number_rows(rows, ["turn", "stored"], ["conv"], name="place")
    initial, fault = _turn_codes(F.col("role"), F.col("text"))
    same = F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256))
    facts = scratch.save(
        placed.select("conv", "place", "turn", same.alias("same"), initial.alias("initial"), fault.alias("fault"))
    )

    # A repeated turn is one that is not the first with its role and text.
    firsts = facts.groupBy("conv", "same").agg(F.min("place").alias("place")).select("conv", "place", F.lit(True).alias("new"))
    coded = facts.join(firsts, ["conv", "place"], "left").withColumn(
        "fault", F.when((F.col("fault") != "b") & F.col("new").isNull(), "d").otherwise(F.col("fault"))
    )
    coded = coded.withColumn("segment", F.expr(f"(place - 1) div {segment_turns}"))
    in_order = F.array_sort(F.collect_list(F.struct("place", F.concat("initial", "fault").alias("code"))))
    segments = coded.groupBy("conv", "segment").agg(F.array_join(in_order["code"], "").alias("codes"))

    def search(row: dict) -> Iterator[dict]:
        yield row | {"options": segment_options(row["codes"], row["segment"] == 0)}

    options = "array<struct<start:int,stop:int,cost:bigint,letters:string>>"
    conv = f"conv {turns.select(F.struct('conv_id')).schema[0].dataType.simpleString()}"
    searched = _map_rows(segments, search, f"{conv}, segment bigint, codes string, options {options}")

    def choose(row: dict) -> Iterator[dict]:
        parts = row["parts"]
        cost, chosen = join_segments([part["options"] for part in parts])
        codes = [*(part["codes"] for part in parts), ""]
        every, position, steps = "".join(codes), 0, []
        for i, (option, own) in enumerate(zip(chosen, codes)):
            # The closing belongs behind the last turn.
            place = i * segment_turns if own else len(every) // 2
            steps.append({"place": place, "position": position, "codes": own, **option})
            position += len(option["letters"]) - option["letters"].count("D")
        counts = {name: every[1::2].count(name[0]) for name in ("blank", "duplicate", "truncated")}
        audit = "".join(option["letters"] for option in chosen)
        yield row | counts | {"illegal": illegal_pairs(every[::2]), "cost": cost, "audit": audit, "steps": steps}

    together = searched.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("segment", "codes", "options"))).alias("parts"))
    numbers = [f"{name} bigint" for name in ("blank", "duplicate", "truncated", "illegal", "cost")]
    step = "array<struct<place:bigint,position:bigint,codes:string,start:int,letters:string>>"
    repaired = scratch.save(_map_rows(together, choose, ", ".join([conv, *numbers, "audit string", f"steps {step}"])))

    def edit(row: dict) -> Iterator[dict]:
        for number, (turn, letter, role) in enumerate(edited_turns(row["letters"], row["codes"], row["start"]), 1):
            yield {
                "conv": row["conv"], "place": row["place"] + turn + 1, "position": row["position"] + number,
                "edit": letter, "new_role": role,
            }

    edits = _map_rows(
        repaired.select("conv", F.inline("steps")), edit, f"{conv}, place bigint, position bigint, edit string, new_role string"
    )
    own = F.when(F.col("edit") != "I", F.col("place"))
    result = edits.withColumn("place", own).join(placed.select("conv", "place", "turn", "role", "text"), ["conv", "place"], "left")
    result = result.select(
        "conv.conv_id", "position", "edit", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = facts.groupBy("conv").agg(F.coalesce(span, F.lit(0)).alias("gaps"))
    summary = repaired.drop("steps").join(gaps, "conv")
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    return summary.select("conv.conv_id", *names), result


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faults, cost and audit of every stored conversation."""
    return repair_conversations(spark.read.parquet(table_path(data_dir, "conversations")))[0]

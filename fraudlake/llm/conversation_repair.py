"""Cheapest repair of conversations whose turns are out of order, missing or broken.

A whole conversation has an optional system turn and then user and assistant turns
in pairs.  Turns may be kept, given another role, deleted or inserted, each at its
price.  All ways to do so form a lattice: a node is a place between two turns
together with the role that came last.  A shortest path through it is found by
auction: the path is extended to the neighbour that looks cheapest by its price, and
where no neighbour is worth the node's own price, that price rises and the path
contracts.  Prices never exceed true distances, so every cheapest path consists of
tight arcs (the price falls by just the arc's cost), and the least one in ASCII order
is traced along them.

A turn enters the lattice as one letter for its role and fault.  A conversation is a
string of such letters, cut into stretches of bounded length, and each distinct
stretch is solved once.  A conversation of several stretches is joined through their
costs between all roles at both ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlake.llm.common import prepare, stored

#: Turns of one stretch.
STRETCH = 128
WHITE = " \t\n\v\f\r"
#: The role that came last: none yet, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Role initials that may follow each state, and the state after them.
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: Where a conversation may end.
ENDS = (START, ASSISTANT)
ROLES = (None, None, "user", "assistant")
#: Prices of the edits, and what a turn that breaks off costs if it stays.
RELABEL, DELETE, INSERT, CUT_OFF_KEPT = 1, 2, 5, 5
FAR = 1 << 40

#: A turn's letter: the initial of its role (x for others) as it is, cut off, or to be deleted.
SOUND, CUT_OFF, LOST = "suax", "SUAX", "0123"
LEGAL = {"su", "ua", "au"}
FAULTS = ("blank", "duplicate", "truncated")


def _after(state: int) -> int:
    """The state after a turn that was inserted or given another role."""
    return ASSISTANT if state == USER else USER


def _arcs(turns: str, i: int, state: int, exits: tuple[int, ...], last: bool) -> Iterator[tuple[str, int, int, int]]:
    """(edit, next place, next state, cost) from a node; the goal lies after place ``len(turns)``."""
    if i < len(turns) or last:
        yield "I", i, _after(state), INSERT
    if i == len(turns):
        if exits[state] < FAR:
            yield "", i + 1, 0, exits[state]
        return
    yield "D", i + 1, state, DELETE
    letter, extra = turns[i], 0
    if letter in LOST:
        return
    if letter in CUT_OFF:
        letter, extra = letter.lower(), CUT_OFF_KEPT
    if letter in FOLLOWS[state]:
        yield "K", i + 1, FOLLOWS[state][letter], extra
    yield "R", i + 1, _after(state), RELABEL + extra


@lru_cache(maxsize=50_000)
def cheapest_edits(turns: str, start: int, exits: tuple[int, ...], last: bool) -> tuple[int, str, int]:
    """Cost, edits and final state of the cheapest way through a stretch.

    ``exits`` is the cost of going on from each state.  Only the last stretch may
    insert turns after its end, so that each insertion has one place.
    """
    n = len(turns)
    arcs = {(i, s): [*_arcs(turns, i, s, exits, last)] for i in range(n + 1) for s in range(4)}
    # no arc may cost less than the prices fall: begin with what the remaining turns cost at least
    least = [0]
    for letter in reversed(turns):
        least.append(least[-1] + (0 if letter in SOUND else DELETE))
    price = {(i, s): least[n - i] for i, s in arcs}
    goal = (n + 1, 0)
    price[goal] = 0
    path = [(0, start)]
    while path[-1] != goal:
        worth, following = min((cost + price[i, s], (i, s)) for _, i, s, cost in arcs[path[-1]])
        if price[path[-1]] == worth:
            path.append(following)
        else:
            price[path[-1]] = worth
            if len(path) > 1:
                path.pop()

    # tight arcs can lead astray: find the nodes from which they reach the goal
    before: dict[tuple[int, int], list] = {}
    for node, out in arcs.items():
        for _, i, s, cost in out:
            if price[node] == cost + price[i, s]:
                before.setdefault((i, s), []).append(node)
    reaches, open_nodes = {goal}, [goal]
    while open_nodes:
        new = [node for node in before.get(open_nodes.pop(), ()) if node not in reaches]
        reaches.update(new)
        open_nodes += new
    node, edits, state = (0, start), [], start
    while node != goal:
        # an edit leads to one state only, so the least letter decides
        state = node[1]
        edit, node = min((e, (i, s)) for e, i, s, cost in arcs[node]
                         if (i, s) in reaches and price[node] == cost + price[i, s])
        edits.append(edit)
    return price[0, start], "".join(edits), state


def join_stretches(stretches: list[str]) -> tuple[int, str]:
    """Cost and edits of a conversation that is cut into stretches."""
    last = len(stretches) - 1
    ahead, cost = [tuple(0 if s in ENDS else FAR for s in range(4))], 0
    for k in range(last, 0, -1):
        costs = [cheapest_edits(stretches[k], s, ahead[-1], k == last)[0] for s in range(4)]
        # only differences matter for the choice, and like stretches then share their solution
        cost += min(costs)
        ahead.append(tuple(c - min(costs) for c in costs))
    state, edits = START, []
    for k, turns in enumerate(stretches):
        own, found, state = cheapest_edits(turns, state, ahead.pop(), k == last)
        cost += own if k == 0 else 0
        edits.append(found)
    return cost, "".join(edits)


def edited_turns(turns: str, edits: str) -> Iterator[tuple[int | None, str | None]]:
    """(place of the turn or None if inserted, new role or None if kept) of every turn of the repaired conversation."""
    state, i = START, 0
    for edit in edits:
        if edit == "K":
            state = FOLLOWS[state][turns[i].lower()]
            yield i, None
        elif edit != "D":
            state = _after(state)
            yield (i if edit == "R" else None), ROLES[state]
        i += edit != "I"


def _letters(turns: DataFrame) -> DataFrame:
    """One light row for each turn, in order: (conv_id, turn, place, same, letter, fault); ``same`` digests its content."""
    text = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE))
    role = F.coalesce("role", F.lit(""))
    ordered = turns.where("conv_id is not null").select(
        "conv_id", "turn", content_key().alias("same"), (text == "").alias("blank"),
        (~F.substring(text, -1, 1).isin(".", "!", "?")).alias("cut_off"),
        F.when(role == "", 0).otherwise(F.instr(F.lit("sua"), F.substring(role, 1, 1))).alias("initial")) \
        .repartitionByRange("conv_id", F.asc_nulls_first("turn"), "same") \
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "same") \
        .withColumn("place", F.monotonically_increasing_id())
    ordered = stored(ordered, "conversation-turns")
    repeated = ordered.where("not blank").groupBy("conv_id", "same") \
        .agg(F.min("place").alias("first"), F.count("*").alias("times")).where("times > 1").drop("times")
    fault = F.when(F.col("blank"), FAULTS[0]).when(F.col("place") > F.col("first"), FAULTS[1]) \
        .when(F.col("cut_off"), FAULTS[2])
    kind = F.when(fault == FAULTS[2], 4).when(fault.isNotNull(), 8).otherwise(0)
    at = kind + F.when(F.col("initial") == 0, 4).otherwise(F.col("initial"))
    return ordered.join(repeated, ["conv_id", "same"], "left").select(
        "conv_id", "turn", "place", "same", F.substring(F.lit(SOUND + CUT_OFF + LOST), at, F.lit(1)).alias("letter"),
        fault.alias("fault"))


def content_key() -> Column:
    """Digest of a turn's role and text."""
    return F.md5(F.concat_ws("\0", F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))))


def plan_repairs(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The faults and cheapest edits of every conversation in ``turns`` (conv_id, turn, role, text).

    Returns two tables.  The first has one row for each conversation: gaps, blank,
    duplicate, truncated, illegal, cost and audit (the edits' initials: Keep, Rerole,
    Delete, Insert).  The second has a row for each turn of the repaired
    conversations: (conv_id, position, same, role), where ``same`` is the content key
    of the turn it comes from (null: inserted) and ``role`` its new role (null: kept).

    Turns are ordered by ``turn``, nulls first, and equal ones by content.  A null role
    is an unknown one, a null text is blank, and rows without conv_id are left out.
    Without rows both tables are empty.
    """
    prepare(turns.sparkSession)
    letters = stored(_letters(turns), "conversation-letters")
    stretches = letters.groupBy("conv_id", F.expr(f"place div {STRETCH}").alias("stretch")).agg(
        F.min("place").alias("place"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "letter"))), lambda x: x.letter), "")
        .alias("letters"), *[F.count_if(F.col("fault") == f).alias(f) for f in FAULTS])
    # a conversation's letters are as long as its audit, which is one value as well
    whole = stretches.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "letters"))).alias("parts"),
                                             *[F.sum(f).alias(f) for f in FAULTS])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for parts in batch.column("parts").to_pylist():
                strings = [p["letters"] for p in parts]
                initials = "".join(strings).lower().translate(str.maketrans(LOST, SOUND))
                rows.append((*join_stretches(strings), sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))))
            cost, audit, illegal = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(illegal, pa.int64()), pa.array(cost, pa.int64()), pa.array(audit, pa.string())],
                [*batch.schema.names, "illegal", "cost", "audit"])

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conv_id, parts, audit in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                # a stretch lies in one partition, where places have no gaps
                places = np.concatenate([np.arange(p["place"], p["place"] + len(p["letters"])) for p in parts]).tolist()
                kept = edited_turns("".join(p["letters"] for p in parts), audit)
                rows = [(None if i is None else places[i], role) for i, role in kept]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([conv_id.as_py()] * len(rows), conv_id.type), pa.array(range(len(rows)), pa.int64()),
                     pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())],
                    ["conv_id", "position", "place", "role"])

    key = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"
    solved = stored(whole.mapInArrow(solve, f"{key}, parts array<struct<place: long, letters: string>>, blank long, "
                                            "duplicate long, truncated long, illegal long, cost long, audit string"),
                    "conversation-audits")
    gaps = letters.groupBy("conv_id").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    plan = solved.select("conv_id", "parts", "audit").mapInArrow(expand, f"{key}, position long, place long, role string")
    return (gaps.join(solved.drop("parts"), "conv_id").select("conv_id", "gaps", *FAULTS, "illegal", "cost", "audit"),
            plan.join(letters.select("place", "same"), "place", "left").select("conv_id", "position", "same", "role"))


def repaired_turns(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """(conv_id, position, role, text) of the repaired conversations; inserted turns have an empty text."""
    contents = turns.select("conv_id", content_key().alias("same"), F.struct("role", "text").alias("old")) \
        .groupBy("conv_id", "same").agg(F.first("old").alias("old"))
    return plan.join(contents, ["conv_id", "same"], "left").select(
        "conv_id", "position", F.coalesce("role", "old.role").alias("role"), F.coalesce("old.text", F.lit("")).alias("text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's ``role:text`` lines; turns stream by and are never held together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest is None or conv_id != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield _digest_rows(done, batch.schema.field(0).type)
            kind = batch.schema.field(0).type
        if digest is not None:
            yield _digest_rows([(current, digest.hexdigest())], kind)

    lines = turns.select("conv_id", "position", F.concat(F.coalesce("role", F.lit("")), F.lit(":"), "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "line") \
        .mapInArrow(run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")


def _digest_rows(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())],
                                      ["conv_id", "sha256"])

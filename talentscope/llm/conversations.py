"""Repair conversations whose turns were lost, emptied, cut short or mislabelled.

A good conversation is empty, or has an optional system turn and then pairs of
a user's and an assistant's turn. The cheapest edits that make it so are a
shortest path through a lattice: a node says how many turns are dealt with and
which role came last. Prices of nodes are found by auction: a path grows along
its best arc while its end is priced at what that arc costs; otherwise the
price rises to that, and the path gives up its end. Prices then tell exactly
how much each node has still to pay, and arcs that cost just the difference of
two prices are those of all cheapest repairs. Among these the trace takes the
first in alphabetical order.
"""

from __future__ import annotations

import hashlib
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.common import q
from ..session import cut_lineage

DELETE, INSERT, KEEP, RELABEL = "DIKR"
COST = {DELETE: 4, INSERT: 3, KEEP: 0, RELABEL: 3}
#: What it costs to leave a turn in that ends in the middle of a sentence.
CUT_SHORT = 3
WHITE_SPACE = " \t\n\x0b\x0c\r"

#: Which role came last: none, then system, user, assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: Whose turn it is after each; a system turn can only come first.
NEXT = (USER, USER, ASSISTANT, USER)
FOLLOWS = {(NONE, SYSTEM), (NONE, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}

EDITS = "conv_id long, step int, edit string, cost int, row long, new_role string, illegal boolean"


def cheapest_edits(roles: list[int], faults: list[str | None]) -> list[tuple[str, int]]:
    """``(edit, role afterwards)`` in order, for turns with these roles and faults.

    Of equally cheap repairs, the one whose edits come first in the alphabet.
    """
    turns = len(roles)
    price = array("q", bytes(32 * (turns + 1)))
    settled = bytearray(4 * (turns + 1))
    settled[4 * turns + NONE] = settled[4 * turns + ASSISTANT] = 1  # complete: nothing left to pay

    def arcs(node: int):
        """``(cost, node, edit)`` of all edits possible at ``node``, in order."""
        at, last = divmod(node, 4)
        follower = NEXT[last]
        found = [(COST[INSERT], node - last + follower, INSERT)]
        if at < turns:
            found.insert(0, (COST[DELETE], node + 4, DELETE))
            if faults[at] not in ("blank", "duplicate"):
                extra = CUT_SHORT if faults[at] else 0
                if (last, roles[at]) in FOLLOWS:
                    found.append((COST[KEEP] + extra, 4 * at + 4 + roles[at], KEEP))
                found.append((COST[RELABEL] + extra, 4 * at + 4 + follower, RELABEL))
        return found

    # Later nodes first: each path then ends after a few steps at a settled one.
    for origin in range(4 * turns + 3, -1, -1):
        if origin % 4 == 3 and origin < 4 * turns:  # no node pays less than the best of the next turn
            price[origin - 3:origin + 1] = array("q", [min(price[origin + 1:origin + 5])] * 4)
        path = [origin]
        while not settled[end := path[-1]]:
            bid, ahead = min((cost + price[node], node) for cost, node, _ in arcs(end))
            if price[end] == bid:
                path.append(ahead)
            else:
                price[end] = bid
                if len(path) > 1:
                    path.pop()
        for node in path:
            settled[node] = 1

    edits, node = [], NONE
    while node < 4 * turns or price[node]:
        node, edit = next((to, edit) for cost, to, edit in arcs(node) if price[node] == cost + price[to])
        edits.append((edit, node % 4))
    return edits


def with_faults(turns: DataFrame, order=("turn",)) -> DataFrame:
    """``row, conv_id, role, text``, the ``order`` columns and ``fault`` of every turn.

    ``fault`` is the first that holds: 'blank' without any character but white
    space; 'duplicate' if an earlier turn of the conversation has the same role
    and text; 'truncated' if it doesn't end in ``.``, ``!`` or ``?``. NULL
    roles and texts count as empty.
    """
    role, text = (F.coalesce(q(name), F.lit("")) for name in ("role", "text"))
    rows = turns.select(F.monotonically_increasing_id().alias("row"), "conv_id", role.alias("role"), text.alias("text"),
                        *(q(name).alias(f"order{k}") for k, name in enumerate(order)))
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(*in_order(rows))
    ending = F.rtrim("text", F.lit(WHITE_SPACE))
    return rows.withColumn("fault", F.when(ending == "", "blank").when(F.row_number().over(earlier) > 1, "duplicate")
                           .when(~F.substring(ending, -1, 1).isin(*".!?"), "truncated"))


def in_order(rows: DataFrame) -> list:
    """The order of turns: by the order columns (NULLs first), then as stored."""
    return [*(F.asc_nulls_first(c) for c in rows.columns if c.startswith("order")), "row"]


def repair(turns: DataFrame, order=("turn",)) -> DataFrame:
    """The edits that repair each conversation of ``turns`` (``conv_id, role, text``).

    One row per edit: ``conv_id, step, edit`` (Delete, Insert, Keep, Relabel),
    its ``cost``, ``role`` and ``text`` afterwards, the turn's ``fault``, and
    ``illegal``: whether the turn's old role could not follow the one before.
    Turns are taken in ``order`` (NULLs first; ties as stored). Repeated rows are
    turns of their own. An empty table gives no rows.

    Only roles and faults of a conversation meet in one task, some 60 bytes a
    turn; texts are joined to the edits afterwards.
    """
    rows = cut_lineage(with_faults(turns, order))

    def edit(batches):
        for key, parts in conversations(batches):
            table = pa.Table.from_batches(parts)
            roles = [INITIALS.get(initial, NONE) for initial in table["initial"].to_pylist()]
            faults, numbers = table["fault"].to_pylist(), iter(table["row"].to_pylist())
            edits = cheapest_edits(roles, faults)
            jumps = iter([False, *((a, b) not in FOLLOWS or NONE in (a, b) for a, b in zip(roles, roles[1:]))])
            kinds = [kind for kind, _ in edits]
            yield pa.RecordBatch.from_arrays(
                [pa.array([key] * len(edits), pa.int64()), pa.array(range(len(edits)), pa.int32()), pa.array(kinds, pa.string()),
                 pa.array([COST[kind] for kind in kinds], pa.int32()),
                 pa.array([None if kind == INSERT else next(numbers) for kind in kinds], pa.int64()),
                 pa.array([ROLES[role] if kind in (INSERT, RELABEL) else None for kind, role in edits], pa.string()),
                 pa.array([kind != INSERT and next(jumps) for kind in kinds], pa.bool_())],
                [field.split()[0] for field in EDITS.split(", ")])

    short = rows.withColumn("initial", F.substring("role", 1, 1)).drop("role", "text")
    edits = cut_lineage(short.repartition("conv_id").sortWithinPartitions("conv_id", *in_order(short))
                        .select("conv_id", "row", "initial", "fault").mapInArrow(edit, EDITS))
    left_in = (F.col("edit") != DELETE) & (F.col("fault") == "truncated")
    return edits.join(rows.select("row", "role", "text", "fault"), "row", "left").select(
        "conv_id", "step", "edit", (F.col("cost") + F.when(left_in, CUT_SHORT).otherwise(0)).alias("cost"),
        F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "fault", "illegal")


def conversations(batches):
    """``(conv_id, [batches])`` for each conversation of rows sorted by it."""
    key, parts = None, []
    for batch in batches:
        keys = batch["conv_id"].to_pylist()
        edges = [k for k in range(1, len(keys)) if keys[k] != keys[k - 1]]
        for a, b in zip([0, *edges], [*edges, len(keys)]):
            if a < b:
                if parts and keys[a] != key:
                    yield key, parts
                    parts = []
                key = keys[a]
                parts.append(batch.slice(a, b - a))
    if parts:
        yield key, parts


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair`'s result: how many turns were
    ``blank, duplicate, truncated, illegal``, the ``cost``, the edits' letters
    (``audit``), and the SHA-256 of the repaired turns (``role:text`` lines).

    Turns stream past in order, so a conversation may exceed memory.
    """
    counts = ("blank", "duplicate", "truncated")

    def digest(batches):
        key, letters, sha, written = None, [], None, False

        def row():
            return pa.RecordBatch.from_arrays([pa.array([key], pa.int64()), pa.array(["".join(letters)]), pa.array([sha.hexdigest()])],
                                              ["conv_id", "audit", "repaired_sha256"])

        for batch in batches:
            for conv, edit, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "edit", "role", "text"))):
                if sha is None or conv != key:
                    if sha is not None:
                        yield row()
                    key, letters, sha, written = conv, [], hashlib.sha256(), False
                letters.append(edit)
                if edit != DELETE:
                    sha.update(f"{chr(10) if written else ''}{role}:{text}".encode())
                    written = True
        if sha is not None:
            yield row()

    digests = (repaired.select("conv_id", "step", "edit", "role", F.when(F.col("edit") != DELETE, F.col("text")).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "step")
               .mapInArrow(digest, "conv_id long, audit string, repaired_sha256 string"))
    sums = repaired.groupBy("conv_id").agg(
        *(F.count_if(F.col("fault") == name).alias(name) for name in counts),
        F.count_if("illegal").alias("illegal"), F.sum("cost").alias("cost"))
    both = digests.withColumnRenamed("conv_id", "conv").join(sums, F.col("conv").eqNullSafe(F.col("conv_id")))
    return both.select("conv_id", *counts, "illegal", "cost", "audit", "repaired_sha256")


def missing_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, gaps``: how many turn numbers between the first and the last are not there."""
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    return turns.groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"))

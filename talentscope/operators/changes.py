"""Merging the application change feed.

The merged state of an application's changes is built from order-insensitive,
idempotent aggregates: for every field the value of the latest change (by
``changed_at``, then ``change_id``) that sets it, plus the latest change and
whether any delete exists. Those are maxima of structs, so:

* the merge is one hash aggregate with map-side partial aggregation; an
  application that changes very often costs one partial row per task;
* arrival order does not matter, and a change delivered twice is harmless,
  which is what lets the streaming variant apply batches as they come.

A delete removes the application, so values after it never show; history
needs the order and uses a window instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import CHANGE_FIELDS, CHANGE_OPS, KEY_COLUMN
from .common import all_of, q
from .ranking import sequence_rank

_TRIM = "^\\s+|\\s+$"


def normalized_op(c) -> Column:
    return F.lower(F.regexp_replace(q(c) if isinstance(c, str) else c, _TRIM, ""))


def distinct_changes(changes: DataFrame, id_column: str = "change_id") -> DataFrame:
    """One row per change id (rows sharing it are copies) with ``op_norm``."""
    return changes.dropDuplicates([id_column]).withColumn("op_norm", normalized_op("op"))


def valid_changes(changes: DataFrame, ops=CHANGE_OPS) -> DataFrame:
    """Distinct changes whose normalised op is known."""
    return distinct_changes(changes).where(F.col("op_norm").isin(list(ops)))


def _order_key() -> Column:
    return F.struct(F.col("changed_at").alias("t"), F.col("change_id").alias("id"))


def change_state(changes: DataFrame, fields=CHANGE_FIELDS, key: str = KEY_COLUMN) -> DataFrame:
    """Per application: ``deleted``, ``last_changed_at`` and, per field, a
    struct ``(t, id, v)`` of the latest change that sets it (NULL if none).

    ``changes`` must already be valid (known op); duplicates do no harm.
    """
    aggs = [
        F.max(F.col("op_norm") == "delete").alias("deleted"),
        F.max(_order_key()).alias("__last"),
    ]
    for f in fields:
        aggs.append(F.max(F.when(q(f).isNotNull(), F.struct(
            F.col("changed_at").alias("t"), F.col("change_id").alias("id"),
            q(f).alias("v")))).alias(f"__set_{f}"))
    return changes.groupBy(key).agg(*aggs)


def merge_states(a: DataFrame, b: DataFrame, fields=CHANGE_FIELDS,
                 key: str = KEY_COLUMN) -> DataFrame:
    """Combine two change states; the result equals the state of all their
    changes together (the merge is associative, commutative and idempotent)."""
    aggs = [F.max("deleted").alias("deleted"), F.max("__last").alias("__last")]
    aggs += [F.max(f"__set_{f}").alias(f"__set_{f}") for f in fields]
    return a.unionByName(b).groupBy(key).agg(*aggs)


def apply_state(base: DataFrame, state: DataFrame, fields=CHANGE_FIELDS,
                key: str = KEY_COLUMN) -> DataFrame:
    """The current table: ``base`` rows without deleted applications, fields
    set by the latest change that sets them, plus ``last_changed_at``.
    Changes for ids missing from ``base`` are ignored."""
    joined = base.join(state, key, "left")
    alive = joined.where(~F.coalesce(F.col("deleted"), F.lit(False)))
    cols = [F.coalesce(F.col(f"__set_{c}")["v"], q(c)).alias(c) if c in fields else q(c)
            for c in base.columns]
    return alive.select(*cols, F.col("__last")["t"].alias("last_changed_at"))


def base_applications(applications: DataFrame, key: str = KEY_COLUMN) -> DataFrame:
    """One row per application id (rows sharing an id are copies)."""
    return applications.dropDuplicates([key])


def apply_changes(applications: DataFrame, changes: DataFrame, fields=CHANGE_FIELDS,
                  key: str = KEY_COLUMN) -> DataFrame:
    """Upsert changed fields and remove deleted applications.

    The de-duplicated base is hash-partitioned by ``key``, which the join
    with the change state reuses, so the large side is shuffled once.
    """
    base = base_applications(applications, key)
    known = base.select(key)
    state = change_state(valid_changes(changes).join(known, key, "left_semi"), fields, key)
    return apply_state(base, state, fields, key)


def invalid_changes(changes: DataFrame, applications: DataFrame, fields=CHANGE_FIELDS,
                    ops=CHANGE_OPS, key: str = KEY_COLUMN) -> DataFrame:
    """Changes that cannot be applied, with reasons in order: 'bad_op',
    'unknown_application', 'empty_update'."""
    known = applications.select(key).distinct().withColumn("__known", F.lit(True))
    c = distinct_changes(changes).join(known, key, "left")
    bad_op = F.col("op").isNull() | ~F.col("op_norm").isin(list(ops))
    unknown = F.col("__known").isNull()
    empty = (F.col("op_norm") == "update") & all_of(q(f).isNull() for f in fields)
    reasons = F.array_compact(F.array(F.when(bad_op, "bad_op"),
                                      F.when(unknown, "unknown_application"),
                                      F.when(F.coalesce(empty, F.lit(False)), "empty_update")))
    return (c.select("change_id", key, reasons.alias("reasons"))
            .where(F.size("reasons") > 0))


def application_history(applications: DataFrame, changes: DataFrame, fields=CHANGE_FIELDS,
                        key: str = KEY_COLUMN, block_size: int = 1 << 20) -> DataFrame:
    """Versions of every application with validity intervals.

    Version 0 is the loaded row (valid from ``loaded_at``); each valid change
    up to and including the first delete adds a version holding the fields
    after it. A delete keeps the fields as before it, whatever its row holds. ``valid_to`` is the next version's ``valid_from``.
    """
    return versions_scan(version_rows(applications, changes, fields, key), fields, key, block_size)


def version_rows(applications: DataFrame, changes: DataFrame, fields=(), key: str = KEY_COLUMN) -> DataFrame:
    """One row per version of every application, unordered: ``key, valid_from,
    is_deleted`` and the ``fields`` that the version sets."""
    base = base_applications(applications.select(key, "loaded_at", *fields), key)
    known = base.select(key)
    ch = valid_changes(changes).join(known, key, "left_semi")
    first_delete = (ch.where(F.col("op_norm") == "delete").groupBy(key)
                    .agg(F.min(_order_key()).alias("__del")))
    ch = (ch.join(first_delete, key, "left")
          .where(F.col("__del").isNull() | (_order_key() <= F.col("__del"))))
    v0 = base.select(key, F.lit(0).alias("__seq"), F.col("loaded_at").alias("valid_from"),
                     F.lit(-1).cast("long").alias("__cid"), F.lit(False).alias("is_deleted"),
                     *[q(f) for f in fields])
    vn = ch.select(key, F.lit(1).alias("__seq"), F.col("changed_at").alias("valid_from"),
                   F.col("change_id").alias("__cid"), (F.col("op_norm") == "delete").alias("is_deleted"),
                   *[F.when(F.col("op_norm") != "delete", q(f)).alias(f) for f in fields])
    return v0.unionByName(vn)


def versions_scan(versions: DataFrame, fields, key: str, block_size: int = 1 << 20) -> DataFrame:
    """Number each key's versions, link each to the next, and carry forward
    the latest non-NULL value of every field, without grouping by key.

    Versions are numbered 1..N in (key, kind, time, change id) order by a
    distributed range sort, then cut into blocks of ``block_size``
    consecutive versions. Windows run per block, so every task gets the same
    number of rows however many versions one key has; a small table of one
    row per block carries values, key starts and next versions across block
    edges.
    """
    order = [F.col(c) for c in (key, "__seq", "valid_from", "__cid")]
    ranked = sequence_rank(versions, order, "__ord", dtype="long").withColumn(
        "__blk", F.floor((F.col("__ord") - 1) / F.lit(block_size)).cast("long"))
    by_block = Window.orderBy("__blk")
    edges = (ranked.groupBy("__blk")
             .agg(F.min(F.struct("__ord", F.col(key).alias("k"), "valid_from")).alias("__first"),
                  F.max(F.struct("__ord", F.col(key).alias("k"))).alias("__last"))
             .select("__blk", F.lag("__last").over(by_block)["k"].alias("__prev_block_key"),
                     F.lead("__first").over(by_block).alias("__next_first")))
    w = Window.partitionBy("__blk").orderBy("__ord")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    prev_key = F.coalesce(F.lag(key).over(w), F.col("__prev_block_key"))
    nxt = F.col("__next_first")
    next_from = F.coalesce(
        F.when(F.lead(key).over(w) == F.col(key), F.lead("valid_from").over(w)),
        F.when(F.lead(key).over(w).isNull() & (nxt["k"] == F.col(key)), nxt["valid_from"]))
    step = (ranked.join(edges, "__blk")
            .withColumn("__is_first", prev_key.isNull() | (prev_key != F.col(key)))
            .withColumn("valid_to", next_from))
    last = {f: F.max(F.when(q(f).isNotNull(), F.struct(
        F.col("__ord").alias("o"), F.col(key).alias("k"), q(f).alias("v")))).over(upto)
        for f in fields}
    local = step.select(
        "__blk", "__ord", key, "valid_from", "valid_to", "is_deleted",
        F.max(F.when(F.col("__is_first"), F.col("__ord"))).over(upto).alias("__start"),
        *[e.alias(f"__last_{f}") for f, e in last.items()])
    prior = by_block.rowsBetween(Window.unboundedPreceding, -1)
    carries = (local.groupBy("__blk")
               .agg(F.max("__start").alias("__bs"),
                    *[F.max(f"__last_{f}").alias(f"__bl_{f}") for f in fields])
               .select("__blk", F.max("__bs").over(prior).alias("__carry_start"),
                       *[F.max(f"__bl_{f}").over(prior).alias(f"__carry_{f}") for f in fields]))
    out = local.join(carries, "__blk")
    start = F.greatest("__start", "__carry_start")
    values = []
    for f in fields:
        best = F.greatest(f"__last_{f}", f"__carry_{f}")
        values.append(F.when(best["k"] == F.col(key), best["v"]).alias(f))
    return out.select(key, (F.col("__ord") - start).cast("int").alias("version"),
                      "valid_from", "valid_to", "is_deleted", *values)


def arrival_delays(changes: DataFrame, late_after_seconds: int = 86400) -> DataFrame:
    """Per normalised op of distinct valid changes: ``changes``, exact delay
    quartiles ``p25``, ``p50``, ``p75`` and ``max_delay`` in seconds, and
    ``late`` (delays over ``late_after_seconds``). Quartiles interpolate
    between sorted delays. Changes are first counted per delay, in parallel even
    if one op holds nearly all of them; quartiles then read those counts."""
    delay = (F.unix_seconds("received_at") - F.unix_seconds("changed_at")).alias("delay")
    d = (valid_changes(changes).select(F.col("op_norm").alias("op"), delay)
         .groupBy("op", "delay").agg(F.count(F.lit(1)).alias("n")))
    pct = F.percentile(F.col("delay").cast("double"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("n"))
    late = F.when(F.col("delay") > late_after_seconds, F.col("n")).otherwise(0)
    return (d.groupBy("op").agg(F.sum("n").alias("changes"), pct.alias("__p"),
                                F.max("delay").alias("max_delay"), F.sum(late).alias("late"))
            .select("op", "changes", *[F.get("__p", i).alias(f"p{p}")
                                       for i, p in enumerate((25, 50, 75))],
                    "max_delay", "late"))

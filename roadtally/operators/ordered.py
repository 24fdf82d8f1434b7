"""Ordered scans that stay balanced when one group holds most of the rows.

``Window.partitionBy(group).orderBy(...)`` sends every row of a group to one
task. Fleet data has such groups: trucks that cannot be identified share one
vehicle key, so a per-vehicle window would put a large share of all trips in a
single task. The operators here run the same scans over a global sort
instead:

1. ``orderBy(group, order...)`` range-partitions the rows on the full key, so a
   hot group is spread over many tasks of similar size;
2. ``monotonically_increasing_id`` numbers rows in sorted order; its top bits
   name the task (``_part``), the low bits the position inside it;
3. a window per task does the local work (``lag``, running sums);
4. a summary with one row per task (bounded by the partition count, so safe
   to broadcast) carries what crosses a task boundary.

Values that are carried to another row are added to the sort key as final
tie-breakers, so rows that tie on the whole key are identical in everything
that is carried, and any order among them gives the same result. The sorted
rows are checkpointed once, so every later step reads the same positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtally.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def _sort_keys(names: Sequence[str]) -> list[Column]:
    return [F.col(n).asc_nulls_first() for n in names]


def _positioned(df: DataFrame, key_names: Sequence[str]) -> DataFrame:
    """Globally sorted rows with their position and task number.

    The result is checkpointed (reliably, in the session's checkpoint
    folder): the local scan and the per-task summary must see the very same
    rows in the very same tasks, and a recomputed sort could place ties or
    range bounds differently. The checkpoint also survives a lost executor.
    """
    checkpoint_root(df.sparkSession)
    positioned = (df.orderBy(*_sort_keys(key_names))
                    .withColumn("_pos", F.monotonically_increasing_id())
                    .withColumn("_part", F.shiftright(F.col("_pos"), 33)))
    return positioned.checkpoint(eager=True)


def _same(names: Sequence[str], other: str) -> Column:
    cond = F.lit(True)
    for i, n in enumerate(names):
        cond = cond & F.col(n).eqNullSafe(F.col(other).getField(f"g{i}"))
    return cond


def _unique(names: Sequence[str]) -> list[str]:
    seen: list[str] = []
    for n in names:
        if n not in seen:
            seen.append(n)
    return seen


def previous_row(df: DataFrame, group: Sequence[str], order: Sequence[str],
                 values: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + v`` for each ``v`` in ``values``: the value on the row
    just before this one within its ``group``, rows ordered by ``order``
    (ascending, nulls first). Null on the first row of a group.

    Equivalent to ``lag(v).over(Window.partitionBy(*group).orderBy(*order))``
    but without putting any group into a single task.
    """
    group, order, values = list(group), list(order), list(values)
    keys = _unique(group + order + values)
    pos = _positioned(df, keys)
    cols = [c for c in df.columns]

    carried = F.struct(*[F.col(g).alias(f"g{i}") for i, g in enumerate(group)],
                       *[F.col(v).alias(f"v{i}") for i, v in enumerate(values)])
    task = Window.partitionBy("_part").orderBy("_pos")
    local = pos.withColumn("_lag", F.lag(carried).over(task))

    # Last row of every non-empty task, then the previous task's last row.
    tails = pos.groupBy("_part").agg(F.max_by(carried, "_pos").alias("_tail"))
    tails = tails.select("_part", F.lag("_tail").over(Window.orderBy("_part")).alias("_before"))

    first_in_task = (F.col("_pos").bitwiseAND(F.lit(_LOW_BITS)) == 0)
    joined = local.join(F.broadcast(tails), "_part", "left")
    joined = joined.withColumn("_prev", F.when(first_in_task, F.col("_before"))
                                         .otherwise(F.col("_lag")))
    same_group = F.col("_prev").isNotNull() & _same(group, "_prev")
    out = [F.col(c) for c in cols] + [
        F.when(same_group, F.col("_prev").getField(f"v{i}")).alias(prefix + v)
        for i, v in enumerate(values)]
    return joined.select(*out)


def running_sum(df: DataFrame, group: Sequence[str], order: Sequence[str],
                value: str, name: str) -> DataFrame:
    """Add ``name``: the running sum of ``value`` within ``group`` in
    ``order`` (ascending, nulls first), including the current row.

    Equivalent to ``sum(value).over(Window.partitionBy(*group).orderBy(*order)
    .rowsBetween(unboundedPreceding, currentRow))`` with hot groups spread
    over many tasks. ``value`` should be integral (counts, 0/1 flags) so the
    result does not depend on summation order.
    """
    group, order = list(group), list(order)
    keys = _unique(group + order + [value])
    pos = _positioned(df, keys)
    cols = [c for c in df.columns]

    local_w = (Window.partitionBy("_part", *group).orderBy("_pos")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = pos.withColumn("_local", F.sum(value).over(local_w))

    # Per task and group: the group's total in that task and where it starts.
    gstruct = F.struct(*[F.col(g).alias(f"g{i}") for i, g in enumerate(group)])
    per_task = (pos.groupBy("_part", gstruct.alias("_g"))
                   .agg(F.sum(value).alias("_s"), F.min("_pos").alias("_first")))
    # Sum of the group's values in earlier tasks: a group has at most one row
    # per task here, so this window is bounded by the task count.
    before_w = (Window.partitionBy("_g").orderBy("_part")
                .rowsBetween(Window.unboundedPreceding, -1))
    per_task = per_task.withColumn("_carry", F.coalesce(F.sum("_s").over(before_w), F.lit(0)))
    # Only the first group of a task can continue from an earlier task.
    heads = (per_task.groupBy("_part")
                     .agg(F.min_by(F.struct("_g", "_carry"), "_first").alias("_head")))

    joined = local.join(F.broadcast(heads), "_part", "left")
    continues = F.col("_head").isNotNull() & _same(group, "_head._g")
    total = F.col("_local") + F.when(continues, F.col("_head._carry")).otherwise(F.lit(0))
    return joined.select(*[F.col(c) for c in cols], total.alias(name))


def segment_numbers(df: DataFrame, group: Sequence[str], order: Sequence[str],
                    values: Sequence[str], starts, name: str,
                    prefix: str = "prev_") -> DataFrame:
    """Number the runs ("segments") of each group in order, in one pass.

    ``starts`` receives a dict mapping each name in ``values`` to the
    previous row's value (null on a group's first row) and returns a boolean
    Column: true where a new segment begins. The result has ``name``, the
    1-based segment number of the row within its group, and the previous
    values as ``prefix + v``. Like ``previous_row`` followed by a running sum
    of the starts, but with a single sort and checkpoint.
    """
    group, order, values = list(group), list(order), list(values)
    keys = _unique(group + order + values)
    pos = _positioned(df, keys)
    cols = [c for c in df.columns]

    carried = F.struct(*[F.col(g).alias(f"g{i}") for i, g in enumerate(group)],
                       *[F.col(v).alias(f"v{i}") for i, v in enumerate(values)])
    task = Window.partitionBy("_part").orderBy("_pos")
    tails = pos.groupBy("_part").agg(F.max_by(carried, "_pos").alias("_tail"))
    tails = tails.select("_part", F.lag("_tail").over(Window.orderBy("_part")).alias("_before"))
    first_in_task = (F.col("_pos").bitwiseAND(F.lit(_LOW_BITS)) == 0)
    local = pos.withColumn("_lag", F.lag(carried).over(task)).join(F.broadcast(tails), "_part", "left")
    local = local.withColumn("_prev", F.when(first_in_task, F.col("_before")).otherwise(F.col("_lag")))
    same_group = F.col("_prev").isNotNull() & _same(group, "_prev")
    prev_cols = {v: F.when(same_group, F.col("_prev").getField(f"v{i}")) for i, v in enumerate(values)}
    marked = local.select("_part", "_pos", *[F.col(c) for c in cols],
                          *[c.alias(prefix + v) for v, c in prev_cols.items()])
    prev_named = {v: F.col(prefix + v) for v in values}
    marked = marked.withColumn("_start", F.coalesce(starts(prev_named), F.lit(False)).cast("long"))

    # Running count of starts: within the task, plus the group's starts in
    # earlier tasks (a group has at most one row per task in this summary).
    local_w = (Window.partitionBy("_part", *group).orderBy("_pos")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = marked.withColumn("_local", F.sum("_start").over(local_w))
    gstruct = F.struct(*[F.col(g).alias(f"g{i}") for i, g in enumerate(group)])
    per_task = (marked.groupBy("_part", gstruct.alias("_g"))
                      .agg(F.sum("_start").alias("_s"), F.min("_pos").alias("_first")))
    before_w = Window.partitionBy("_g").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    per_task = per_task.withColumn("_carry", F.coalesce(F.sum("_s").over(before_w), F.lit(0)))
    heads = per_task.groupBy("_part").agg(F.min_by(F.struct("_g", "_carry"), "_first").alias("_head"))
    joined = counted.join(F.broadcast(heads), "_part", "left")
    continues = F.col("_head").isNotNull() & _same(group, "_head._g")
    number = F.col("_local") + F.when(continues, F.col("_head._carry")).otherwise(F.lit(0))
    return joined.select(*[F.col(c) for c in cols], *[F.col(prefix + v) for v in values],
                         number.alias(name))


def row_number_in_group(df: DataFrame, group: Sequence[str], order: Sequence[str],
                        name: str) -> DataFrame:
    """Add ``name``: 1-based position of the row within ``group`` in ``order``,
    like ``row_number()`` over a per-group window, balanced for hot groups."""
    one = "_one_for_count"
    counted = running_sum(df.withColumn(one, F.lit(1).cast("long")), group, order, one, name)
    return counted.drop(one)

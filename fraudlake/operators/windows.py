"""Exact trailing-time-window aggregates that scale with hot keys.

Spark evaluates a frame whose lower end is fixed in one pass, as rows only ever enter
it, but starts anew for every row when both ends move.  So a trailing sum over
``[t - lower, t - upper]`` is taken as the difference of two running sums: over all
times up to ``t - upper``, and over all up to ``t - lower - 1us``.  Each window costs two
passes over sorted rows, whatever its length.

A key's rows are cut into stretches of time at least as long as the longest window.  A
row is shuffled to its own stretch and, where a window of the next one can reach it, to
that one too.  All windows of a key share this one shuffle, and a hot key is spread over
as many tasks as it has stretches.  Within a task, rows are streamed.  Timestamps are
integer microseconds, so window bounds are exact.

``prefix_sums`` is for events and probes at different times: running sums inside chunks
of time, plus the totals of a key's earlier chunks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
HOUR_US = 3600 * MICROS_PER_SECOND
DAY_US = 24 * HOUR_US
DEFAULT_CHUNK_US = HOUR_US
#: Least length of a key's stretches for trailing windows.
STRETCH_US = 30 * DAY_US


def _chunk_of(col: str, chunk_us: int) -> Column:
    """Chunk number of an instant (integer division: exact and monotonic)."""
    return F.expr(f"`{col}` div {int(chunk_us)}")


def prefix_sums(points: DataFrame, keys: Sequence[str], values: Sequence[str],
                chunk_us: int = DEFAULT_CHUNK_US) -> DataFrame:
    """Evaluate prefix sums at probe rows.

    ``points`` holds keys, ``_x`` (long micros), ``_kind`` (0 = event, 1 = probe),
    the value columns (NULL on probes) and any payload columns.  Returns the
    probe rows with each value column replaced by the sum of that value over
    same-key events with ``_x <= probe._x``.
    """
    keys = list(keys)
    values = list(values)
    payload = [c for c in points.columns if c not in keys and c not in values
               and c not in ("_x", "_kind")]
    chunked = points.withColumn("_chunk", _chunk_of("_x", chunk_us))
    part = [*keys, "_chunk"]
    # 1. running sums inside each (key, chunk); events sort before probes at equal time,
    #    and each chunk's total from a whole-partition window on the same partitioning
    run = (Window.partitionBy(*part).orderBy("_x", "_kind")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    whole = Window.partitionBy(*part)
    local = chunked.select(
        *part, "_x", "_kind", *payload,
        *[F.coalesce(F.sum(v).over(run), F.lit(0)).alias(f"_loc_{v}") for v in values],
        *[F.coalesce(F.sum(v).over(whole), F.lit(0)).alias(f"_tot_{v}") for v in values])
    # 2. chunk offsets: a key's earlier chunk totals (one row per chunk and key)
    totals = local.groupBy(*part).agg(*[F.max(f"_tot_{v}").alias(f"_tot_{v}") for v in values])
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*part, *[
        F.coalesce(F.sum(f"_tot_{v}").over(earlier), F.lit(0)).alias(f"_off_{v}")
        for v in values])
    # 3. probe prefix = offset + running sum inside the chunk
    probes = local.where(F.col("_kind") == 1)
    joined = probes.join(offsets, part, "inner")
    return joined.select(*keys, "_x", *payload,
                         *[(F.col(f"_off_{v}") + F.col(f"_loc_{v}")).alias(v) for v in values])


def trailing_window_sums(rows: DataFrame, id_col: str, keys: Sequence[str], t_us: str,
                         values: Mapping[str, Column],
                         windows: Mapping[str, tuple[int, int]],
                         chunk_us: int = STRETCH_US,
                         carry: Sequence[str] = (),
                         distinct: Mapping[str, tuple[str, int]] | None = None) -> DataFrame:
    """Per row and per named window ``(lower_us, upper_us)``: sums of ``values``
    over same-key rows with ``t - lower_us <= time <= t - upper_us``.

    ``distinct`` names counts of distinct members, each as ``(member column, lower_us)``:
    how many there are among same-key rows with ``t - lower_us <= time <= t``, NULL
    being a member of its own.

    All of them share one shuffle.  Output: ``id_col``, the ``carry`` columns, one column
    ``<window>_<value>`` per window and value, and one per distinct count (all NULL
    for rows with a NULL key).
    """
    keys, distinct = list(keys), dict(distinct or {})
    reach = max([int(lower) for lower, _ in windows.values()] + [int(lower) for _, lower in distinct.values()])
    stretch = max(int(chunk_us), reach, 1)
    has_key = reduce(and_, [F.col(k).isNotNull() for k in keys])
    # rows without a key need no neighbours and are spread evenly
    stretches = F.when(has_key, F.sequence(_chunk_of(t_us, stretch), F.expr(f"(`{t_us}` + {reach}) div {stretch}"))) \
        .otherwise(F.array(F.xxhash64(id_col)))
    placed = rows.select("*", F.posexplode(stretches).alias("_copy", "_stretch"))
    placed = placed.withColumns({f"_kept_{c}": F.when(F.col("_copy") == 0, F.col(c)) for c in carry}) \
        .repartition(*keys, "_stretch")

    part = [*keys, "_stretch"]
    t = F.col(t_us)
    running = {f"_v_{name}": value for name, value in values.items()}
    for name, (member, lower) in distinct.items():
        # a member enters with a row that follows none of its own within the window's
        # length, and leaves that long after a row that is followed by none
        same = Window.partitionBy(*part, member).orderBy(t_us, id_col)
        running[f"_in_{name}"] = F.when(F.lag(t_us).over(same) >= t - int(lower), 0).otherwise(1)
        running[f"_out_{name}"] = F.when(F.lead(t_us).over(same) <= t + int(lower), 0).otherwise(1)
    placed = placed.withColumns(running)

    sums: dict[str, Column] = {}

    def up_to(column: str, back_us: int) -> Column:
        """Sum of ``column`` over the stretch's rows at least ``back_us`` before this one."""
        frame = Window.partitionBy(*part).orderBy(t_us).rangeBetween(Window.unboundedPreceding, -int(back_us))
        name = f"_sum{int(back_us)}{column}"
        sums[name] = F.coalesce(F.sum(column).over(frame), F.lit(0))
        return F.col(name)

    outs = {f"{w}_{v}": up_to(f"_v_{v}", upper) - up_to(f"_v_{v}", lower + 1)
            for w, (lower, upper) in windows.items() for v in values}
    outs |= {name: up_to(f"_in_{name}", 0) - up_to(f"_out_{name}", lower + 1) for name, (_, lower) in distinct.items()}
    return placed.select("*", *[c.alias(n) for n, c in sums.items()]).where("_copy = 0").select(
        id_col, *[F.col(f"_kept_{c}").alias(c) for c in carry],
        *[F.when(has_key, c).alias(n) for n, c in outs.items()])


def trailing_sums(rows: DataFrame, id_col: str, keys: Sequence[str], t_us: str,
                  values: Mapping[str, Column], lower_us: int, upper_us: int = 0,
                  chunk_us: int = STRETCH_US, carry: Sequence[str] = ()) -> DataFrame:
    """Per row: sums of ``values`` over same-key rows with
    ``t - lower_us <= time <= t - upper_us`` (both ends inclusive).

    Every row of ``rows`` gets one output row (``id_col``, the ``carry``
    columns, one column per value); rows with a NULL key get NULL sums.
    """
    out = trailing_window_sums(rows, id_col, keys, t_us, values, {"w": (lower_us, upper_us)},
                               chunk_us, carry)
    return out.select(id_col, *carry, *[F.col(f"w_{v}").alias(v) for v in values])


def trailing_distinct_counts(rows: DataFrame, id_col: str, keys: Sequence[str], t_us: str,
                             member: str, lower_us: int,
                             chunk_us: int = STRETCH_US) -> DataFrame:
    """Per row: number of distinct ``member`` values among same-key rows with
    ``t - lower_us <= time <= t`` (NULL for rows with a NULL key).

    ``member`` NULL counts as a value of its own.
    """
    return trailing_window_sums(rows, id_col, keys, t_us, {}, {}, chunk_us, distinct={"distinct_count": (member, lower_us)})

"""Running values over ordered groups without one task per group.

``Window.partitionBy(group).orderBy(...)`` sorts each group inside a single
task, so one hot key or one large topic partition becomes one straggler.
:func:`segmented_scan` sorts all rows by group and order into ranges of about
equal size instead, whatever the sizes of the groups:

1. a range shuffle gives every row the number of its range, and a window pass
   per range and group computes the running values there (copies of a row are
   dropped on the way);
2. only the first and the last group of a range can go on in another one, so
   the totals of these, at most two rows per range, are carried forward;
3. the carried rows are broadcast and added to the rows of their group.

Supported running values, each evaluated over the rows *up to and including*
the current one unless ``exclusive`` is set:

* ``sums``   -- running sum (0 before the first value)
* ``maxes``  -- running maximum
* ``lasts``  -- the value of the latest row (in order) where it is not null
* ``firsts`` -- the value of the group's first row
* ``nexts``  -- the value of the next row of the group (null on the last row)
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiderow.session import checkpoint_root

RANGE = "__scan_range"
HEAD = "__scan_head"
#: Most rows of a range on average, so that a task needs the same memory whatever the size of the table.
ROWS = 1 << 18
#: Fewer rows than this aren't worth a task of their own.
LEAST_ROWS = 1 << 14


def ranges_for(rows: DataFrame) -> int:
    """Number of ranges for a scan of about as many rows as ``rows`` has."""
    n, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    return max(-(-n // ROWS), min(cores, -(-n // LEAST_ROWS)), 1)


def segmented_scan(df: DataFrame, by: Sequence[str], order: Sequence[str], *,
                   sums: dict[str, Column] | None = None, maxes: dict[str, Column] | None = None,
                   lasts: dict[str, Column] | None = None, firsts: dict[str, Column] | None = None,
                   nexts: dict[str, Column] | None = None, exclusive: bool = False, dedupe: bool = False,
                   ranges: int | None = None) -> DataFrame:
    """Add running values to ``df``, over the rows of each group ``by`` in ascending ``order``.

    Nulls come first, and a null group is a group.  Rows that tie in ``order``
    take any order among themselves.  ``dedupe`` drops copies of whole rows.
    ``ranges`` sets the number of ranges, which otherwise follows from the number
    of rows; where counting ``df`` is expensive, give ``ranges_for`` its input.
    """
    ranges = ranges or ranges_for(df)
    sums, maxes, lasts, firsts, nexts = (group or {} for group in (sums, maxes, lasts, firsts, nexts))
    # A first or next value may itself be null, so these travel inside a struct.
    values = {**sums, **maxes, **lasts, **{n: F.struct(v.alias("v")) for n, v in {**firsts, **nexts}.items()}}
    taken = df.withColumns({f"__scan_{n}": v for n, v in values.items()})
    taken = taken.repartitionByRange(ranges, *by, *order).withColumn(RANGE, F.spark_partition_id())
    taken = taken.repartitionById(ranges, F.col(RANGE))  # one range a task
    if dedupe:
        taken = taken.distinct()  # a hash aggregate that reuses the placement above

    segment = Window.partitionBy(RANGE, *by).orderBy(*order)
    upto = segment.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = segment.rowsBetween(Window.unboundedPreceding, -1) if exclusive else upto
    whole = segment.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.partitionBy(*by).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*by).orderBy(RANGE)

    running, totals, carried, result = {}, {}, {}, {}

    def scan(n: str, own: Column, total: Column, carry: Column, combined: Column) -> None:
        running[f"__own_{n}"], totals[f"__total_{n}"], carried[f"__carried_{n}"], result[n] = own, total, carry, combined

    for n in values:
        v, total, own, earlier = f"__scan_{n}", F.col(f"__total_{n}"), F.col(f"__own_{n}"), F.col(f"__carried_{n}")
        if n in sums:
            scan(n, F.sum(v).over(seen), F.sum(v).over(whole), F.sum(total).over(before),
                 F.coalesce(earlier, F.lit(0)) + F.coalesce(own, F.lit(0)))
        elif n in maxes:
            scan(n, F.max(v).over(seen), F.max(v).over(whole), F.max(total).over(before), F.greatest(earlier, own))
        elif n in lasts:
            scan(n, F.last(v, ignorenulls=True).over(seen), F.last(v, ignorenulls=True).over(whole),
                 F.last(total, ignorenulls=True).over(before), F.coalesce(own, earlier))
        elif n in firsts:
            scan(n, F.first(v).over(upto), F.first(v).over(upto), F.first(total).over(before), F.coalesce(earlier, own)["v"])
        else:
            scan(n, F.lead(v).over(segment), F.first(v).over(upto), F.lead(total).over(after), F.coalesce(own, earlier)["v"])

    checkpoint_root(df.sparkSession)
    local = taken.select(*df.columns, RANGE, *(c.alias(n) for n, c in {**running, **totals}.items()),
                         (F.row_number().over(segment) == 1).alias(HEAD)).checkpoint()

    heads, group = local.where(HEAD).select(RANGE, *by, *totals), F.struct(*by)
    ends = heads.groupBy(F.col(RANGE).alias("__ends")).agg(F.min(group).alias("__low"), F.max(group).alias("__high"))
    open_groups = heads.join(F.broadcast(ends), F.col(RANGE) == F.col("__ends")).where(
        group.eqNullSafe(F.col("__low")) | group.eqNullSafe(F.col("__high")))
    passed = open_groups.select(F.col(RANGE).alias("__to"), *(F.col(c).alias(f"__by_{c}") for c in by),
                                *(c.alias(n) for n, c in carried.items()))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"__by_{c}")) for c in by], F.col(RANGE) == F.col("__to"))
    joined = local.join(F.broadcast(passed), same, "left")
    return joined.select(*df.columns, *(c.alias(n) for n, c in result.items()))

"""Questions about the order of events in time: what comes next, and how much goes on at once.

Both answer them for every key (a place, a zone) without comparing events in pairs.  A
key may hold a large share of all events, so its time is cut into hours that are
worked on apart; what one hour needs to know of the others is one row for each hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spacetile.sources.shared import stage_table

PART = "hour"


def _part_of(ts: Column) -> Column:
    return F.date_trunc(PART, ts).cast("timestamp_ntz")


def _coming(moments: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``coming``: the next two events at or after each moment ``at`` of the same keys.

    A row with an ``event`` (``struct<ts, id>``) is an event itself, others only ask.
    """
    order = Window.partitionBy(*keys).orderBy(F.desc("at"), F.isnull("event"), F.desc("event"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after_it = moments.withColumn("_then", F.last("event", ignorenulls=True).over(before))
    both = F.when(F.col("event").isNotNull(), F.array("event", "_then"))
    return after_it.withColumn("coming", F.last(both, ignorenulls=True).over(so_far)).drop("_then")


def next_events(asking: DataFrame, events: DataFrame, keys: list[str]) -> DataFrame:
    """For every row of ``asking(*keys, id, ts)``, the next row of ``events(*keys, id, ts)``.

    Returns ``id, next_id, next_ts``: the earliest event of equal keys at or after ``ts``,
    other than the one with the row's own ``id``; of equal times the smallest ``id``.  Both
    are null if there is none.  Keys, ids and times are not null.
    """
    event = F.struct("ts", "id")
    moments = stage_table(
        events.select(*keys, _part_of(F.col("ts")).alias("part"), F.col("ts").alias("at"), event.alias("event"), F.lit(None).cast("long").alias("asked"))
        .unionByName(asking.select(*keys, _part_of(F.col("ts")).alias("part"), F.col("ts").alias("at"),
                                   F.lit(None).cast(events.select(event.alias("e")).schema["e"].dataType).alias("event"), F.col("id").alias("asked"))), "moments")
    within = _coming(moments, [*keys, "part"]).where("asked is not null")
    # Of every hour, its first two events; and every hour asks what comes after it.
    rank = F.row_number().over(Window.partitionBy(*keys, "part").orderBy("event"))
    firsts = (moments.where("event is not null").withColumn("_rank", rank).where("_rank <= 2")
              .select(*keys, "part", F.col("event.ts").alias("at"), "event"))
    ends = moments.where("asked is not null").select(*keys, "part").distinct().select(
        *keys, "part", (F.col("part") + F.expr(f"INTERVAL '1' {PART}")).alias("at"), F.lit(None).cast(firsts.schema["event"].dataType).alias("event"))
    later = _coming(firsts.unionByName(ends), keys).where("event is null").select(*keys, "part", F.col("coming").alias("later"))
    none = F.array().cast(within.schema["coming"].dataType)
    candidates = F.concat(F.coalesce("coming", none), F.coalesce("later", none))
    found = F.get(F.filter(candidates, lambda e: e.isNotNull() & (e["id"] != F.col("asked"))), 0)
    return within.join(later, [*keys, "part"], "left").withColumn("found", found).select(
        F.col("asked").alias("id"), F.col("found.id").alias("next_id"), F.col("found.ts").alias("next_ts"))


def peak_overlap(spans: DataFrame, key: str) -> DataFrame:
    """The most rows of ``spans(key, starts, ends)`` that are under way at one moment.

    A span holds its start but not its end; one that doesn't end after it starts, or
    lacks either, is never under way.  Returns ``key, peak, peak_start``, the latter the earliest
    moment with that many, for every key with a span that is ever under way.
    """
    change = F.array(F.struct(F.col("starts").alias("at"), F.lit(1).alias("by")), F.struct(F.col("ends").alias("at"), F.lit(-1).alias("by")))
    changes = stage_table(
        spans.where(F.col("ends") > F.col("starts")).select(key, F.inline(change))
        .groupBy(key, "at").agg(F.sum("by").alias("by")).withColumn("part", _part_of(F.col("at"))), "changes")
    in_order = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = changes.groupBy(key, "part").agg(F.sum("by").alias("by")).select(
        key, "part", F.coalesce(F.sum("by").over(in_order), F.lit(0)).alias("begin"))
    running = Window.partitionBy(key, "part").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = changes.withColumn("n", F.sum("by").over(running)).join(begins, [key, "part"]).withColumn("n", F.col("n") + F.col("begin"))
    highest = counted.groupBy(key, "part").agg(F.max("n").alias("n"), F.min_by("at", F.struct(-F.col("n"), "at")).alias("at"))
    return highest.groupBy(key).agg(F.max("n").alias("peak"), F.min_by("at", F.struct(-F.col("n"), "at")).alias("peak_start"))

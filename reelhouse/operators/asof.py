"""As-of joins: for each row the latest event of its key before the row's time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_before(rows: DataFrame, events: DataFrame, key: str, time: str, event_time: str, event_id: str,
                bucket_seconds: int = 3600) -> DataFrame:
    """``rows`` with ``event``, the latest of ``events`` with the same ``key`` strictly before ``time``, or null.

    ``event`` is a struct of the event's columns; ties in ``event_time`` go to the larger ``event_id``, which no two events share. Rows and events
    are put in order within time buckets of a key, and what came before a bucket is looked up among the last events of the
    buckets. So a key with a large share of all events is never sorted in one task, only its buckets are.
    """
    def bucket(moment: str) -> Column:
        return F.floor(F.unix_seconds(moment) / bucket_seconds).alias("_bucket")

    event = F.struct(F.col(event_time).alias("_time"), F.col(event_id).alias("_id"), F.struct(*events.columns).alias("_event"))
    happened = events.select(F.col(key).alias("_key"), bucket(event_time), event.alias("_last"))
    asked = rows.select(F.col(key).alias("_key"), bucket(time), F.col(time).alias("_time"), F.struct(*rows.columns).alias("_row"))

    mixed = asked.unionByName(happened.withColumn("_time", F.col("_last._time")), allowMissingColumns=True)
    # Rows stand before the events of the same moment.
    within = Window.partitionBy("_key", "_bucket").orderBy("_time", F.col("_last._id").asc_nulls_first())
    found = (mixed.withColumn("_within", F.last("_last", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, -1)))
             .where("_row is not null"))

    buckets = mixed.groupBy("_key", "_bucket").agg(F.max(F.struct("_last._time", "_last._id")).alias("_newest"))
    earlier = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    newest = F.when(F.col("_newest._time").isNotNull(), F.col("_newest"))
    before = buckets.select("_key", "_bucket", F.last(newest, ignorenulls=True).over(earlier)["_id"].alias("_id")).where("_id is not null")
    carried = before.join(happened.select(F.col("_last._id").alias("_id"), F.col("_last._event").alias("_before")), "_id").drop("_id")
    return (found.join(carried, ["_key", "_bucket"], "left")
            .select("_row.*", F.coalesce("_within._event", "_before").alias("event")))

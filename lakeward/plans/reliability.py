"""How long machines run before their next error, unfinished runs included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeward.functions.columns import label, micro_diff, time_slice
from lakeward.operators.ordered import with_neighbour
from lakeward.sources.tables import read_factory

OBSERVED = ("2026-03-01 00:00:00", "2026-06-01 00:00:00")


def error_free_spells(machines: DataFrame, events: DataFrame, begin: str, end: str) -> DataFrame:
    """(factory, production_line, days, failed): one row for every run of a machine up to an error or the end.

    A machine's first run starts with the observation, and every error starts the next. Errors at
    the same time are one.
    """
    moment = lambda text: F.lit(text).cast("timestamp_ntz")
    errors = (events.where((label("event_type") == "error") & (F.col("event_time") > moment(begin)) & (F.col("event_time") < moment(end)))
                    .select("machine_id", "event_time").distinct())
    known = machines.select("machine_id", "factory", "production_line")
    starts = errors.unionByName(known.select("machine_id", moment(begin).alias("event_time")))
    spells = with_neighbour(starts, ["machine_id"], ["event_time"], time_slice("event_time", 24), [], "next")
    until = F.coalesce("nb.event_time", moment(end))
    return (spells.select("machine_id", F.floor(micro_diff(until, "event_time") / F.lit(86_400_000_000)).cast("int").alias("days"),
                          F.col("nb").isNotNull().alias("failed"))
                  .join(known, "machine_id").select("factory", "production_line", "days", "failed"))


def survival_curve(spells: DataFrame) -> DataFrame:
    """(factory, production_line, days, at_risk, failures, survival) by the product-limit estimate.

    Spells are counted by day before the curve is drawn, so a line has no more rows than days.
    """
    line = Window.partitionBy("factory", "production_line")
    daily = (spells.groupBy("factory", "production_line", "days").agg(F.count("*").alias("ended"), F.count_if("failed").alias("failures"))
                   .withColumn("at_risk", F.sum("ended").over(line.orderBy(F.desc("days")))).where("failures > 0"))
    return (daily.withColumn("survival", F.product(1 - F.col("failures") / F.col("at_risk")).over(line.orderBy("days")))
                 .select("factory", "production_line", "days", "at_risk", "failures", "survival"))


def error_free_time(spark: SparkSession, base: str, begin: str = OBSERVED[0], end: str = OBSERVED[1]) -> DataFrame:
    """The share of machines on each production line that run at least so many days without an error."""
    return survival_curve(error_free_spells(read_factory(spark, base, "machines"), read_factory(spark, base, "production_events"), begin, end))


ERROR_FREE_TIME_SQL = """
WITH e AS (
  SELECT machine_id, event_time AS t FROM production_events WHERE lower(trim(event_type)) = 'error'
    AND event_time > TIMESTAMP '2026-03-01' AND event_time < TIMESTAMP '2026-06-01'
  UNION SELECT machine_id, TIMESTAMP '2026-03-01' FROM machines),
s AS (SELECT machine_id, t, lead(t) OVER (PARTITION BY machine_id ORDER BY t) AS next FROM e),
d AS (SELECT factory, production_line, epoch_us(coalesce(next, TIMESTAMP '2026-06-01') - t) // 86400000000 AS days, next IS NOT NULL AS failed
      FROM s JOIN machines USING (machine_id)),
c AS (SELECT factory, production_line, days, count(*) AS ended, count(*) FILTER (failed) AS failures FROM d GROUP BY ALL),
r AS (SELECT *, sum(ended) OVER (PARTITION BY factory, production_line ORDER BY days DESC) AS at_risk FROM c)
SELECT factory, production_line, CAST(days AS INTEGER) AS days, CAST(at_risk AS BIGINT) AS at_risk, failures,
       product(1 - failures / at_risk) OVER (PARTITION BY factory, production_line ORDER BY days) AS survival
FROM r WHERE failures > 0
"""

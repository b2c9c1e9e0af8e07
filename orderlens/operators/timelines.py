"""Reports over days: open orders by the status they had then, and days with unusual order counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.marts import as_date
from orderlens.operators.staging import with_staging
from orderlens.schemas import ESTIMATE, PURCHASE, VOID_STATUSES

# The steps an order takes while it is open, in order, and what ends them.
OPEN_STEPS = ("created", "approved", "shipped")
FINAL_STEPS = ("delivered", *VOID_STATUSES)
# Weeks that say what is usual for a weekday.
USUAL_WEEKS = 8


def backlog_from_history(changes: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Open orders per day and status at the end of every day from ``start`` to ``end``.

    ``changes`` holds order_id, order_status, changed_at and the order's
    estimate, one row per change. An order has the furthest step reached so
    far, so each step is valid from its day until a later one is reached; an
    order is at risk while its estimate's day has passed. Each validity turns
    into dated +1 and -1 events that are summed per day and then added up along
    the calendar: no order is repeated for the days it stays open. Changes
    after a day never alter that day, and repeated rows don't count twice.
    """
    steps = (*OPEN_STEPS, "end")
    step = F.when(F.col("order_status").isin(*FINAL_STEPS), "end").otherwise(F.col("order_status"))
    reached = changes.groupBy("order_id").agg(
        *(F.min(F.when(step == s, F.col("changed_at").cast("date"))).alias(s) for s in steps),
        F.max(F.col(ESTIMATE).cast("date")).alias("estimate"))
    spans = F.array(*(F.struct(F.lit(s).alias("order_status"), F.col(s).alias("since"),
                               F.array_min(F.array(*steps[n:])).alias("until")) for n, s in enumerate(OPEN_STEPS, 1)))
    valid = (reached.select("estimate", F.explode(spans).alias("s")).select("estimate", "s.*")
             .where("since is not null and (until is null or until > since)")
             .withColumn("risk", F.greatest("since", F.date_add("estimate", 1))))
    late = F.col("estimate").isNotNull() & (F.col("until").isNull() | (F.col("risk") < F.col("until")))
    events = F.array(*(F.struct(day.alias("day"), F.lit(n).alias("n"), F.lit(r).alias("r")) for day, n, r in (
        (F.col("since"), 1, 0), (F.col("until"), -1, 0), (F.when(late, F.col("risk")), 0, 1), (F.when(late, F.col("until")), 0, -1))))
    first, last = as_date(start), as_date(end)
    deltas = (valid.select("order_status", F.explode(events).alias("e")).where(F.col("e.day") <= last)
              .groupBy(F.greatest("e.day", first).alias("snapshot_date"), "order_status")
              .agg(F.sum("e.n").alias("n"), F.sum("e.r").alias("r")))
    calendar = (changes.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("snapshot_date"))
                .withColumn("order_status", F.explode(F.array(*map(F.lit, OPEN_STEPS)))))
    so_far = Window.partitionBy("order_status").orderBy("snapshot_date")
    return calendar.join(deltas, ["snapshot_date", "order_status"], "left").select(
        "snapshot_date", "order_status", F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("open_orders"),
        F.coalesce(F.sum("r").over(so_far), F.lit(0)).alias("at_risk_orders"))


def order_volume_anomalies(orders: DataFrame) -> DataFrame:
    """Orders per purchase day, what is usual for the weekday, and whether the day is a ``gap`` or a ``peak``.

    Usual is the median of the same weekday in the eight weeks before. A day
    stands out when it is off by more than five times their median deviation,
    the square root of the median or one order, whichever is most, so that
    small counts and steady weeks don't raise alarms. Days without orders
    count; the first eight weeks can't be judged. Orders are counted per day
    first, and only one row per calendar day meets the windows.
    """
    day = F.col(PURCHASE).cast("date")
    counts = orders.where(day.isNotNull()).groupBy(day.alias("order_day")).agg(F.count_distinct("order_id").alias("n"))
    calendar = (counts.agg(F.min("order_day").alias("first"), F.max("order_day").alias("last")).where("first is not null")
                .select(F.explode(F.sequence("first", "last")).alias("order_day")))
    before = Window.partitionBy(F.weekday("order_day")).orderBy("order_day").rowsBetween(-USUAL_WEEKS, -1)
    middle = USUAL_WEEKS // 2

    def median(values):
        ranked = F.array_sort(values)
        return (F.get(ranked, F.lit(middle - 1)) + F.get(ranked, F.lit(middle))) / 2

    days = (calendar.join(counts, "order_day", "left").withColumn("order_count", F.coalesce("n", F.lit(0)))
            .withColumn("usual", F.collect_list("order_count").over(before))
            .withColumn("usual", F.when(F.size("usual") == USUAL_WEEKS, F.col("usual")))
            .withColumn("expected_count", median(F.col("usual")))
            .withColumn("deviation", median(F.transform("usual", lambda n: F.abs(n - F.col("expected_count")))))
            .withColumn("allowed_deviation", F.when(F.col("usual").isNotNull(), 5 * F.greatest(
                "deviation", F.sqrt("expected_count"), F.lit(1.0)))))
    off = F.col("order_count") - F.col("expected_count")
    return days.select("order_day", "order_count", "expected_count", "allowed_deviation",
                       F.when(off < -F.col("allowed_deviation"), "gap").when(off > F.col("allowed_deviation"), "peak").alias("anomaly"))


def backlog_from_history_sql(changes: str, start: str, end: str) -> str:
    """A count for every day and status over the status changes that the query ``changes`` returns."""
    return f"""
WITH h AS ({changes}),
r AS (SELECT order_id, CAST(changed_at AS DATE) AS day, {ESTIMATE} AS estimate,
             CASE order_status WHEN 'created' THEN 1 WHEN 'approved' THEN 2 WHEN 'shipped' THEN 3 ELSE 4 END AS step FROM h),
d AS (SELECT CAST(d AS DATE) AS snapshot_date FROM generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY) t(d)),
o AS (SELECT snapshot_date, order_id, max(step) AS step, max(CAST(estimate AS DATE)) < snapshot_date AS risk
      FROM d JOIN r ON r.day <= snapshot_date GROUP BY snapshot_date, order_id)
SELECT d.snapshot_date, s.order_status, count(o.order_id) AS open_orders, CAST(count(*) FILTER (WHERE o.risk) AS BIGINT) AS at_risk_orders
FROM d CROSS JOIN (VALUES ('created', 1), ('approved', 2), ('shipped', 3)) s(order_status, step)
LEFT JOIN o ON o.snapshot_date = d.snapshot_date AND o.step = s.step GROUP BY ALL
"""


ORDER_VOLUME_ANOMALIES_SQL = with_staging("stg_orders") + f"""
, n AS (SELECT CAST({PURCHASE} AS DATE) AS day, count(DISTINCT order_id) AS n FROM stg_orders WHERE {PURCHASE} IS NOT NULL GROUP BY day),
c AS (SELECT CAST(d AS DATE) AS day FROM generate_series((SELECT min(day) FROM n), (SELECT max(day) FROM n), INTERVAL 1 DAY) t(d)),
a AS (SELECT day, coalesce(n, 0) AS n FROM c LEFT JOIN n USING (day)),
e AS (SELECT a.day, a.n, median(b.n) AS expected, list(b.n) AS usual FROM a LEFT JOIN a b
      ON b.day < a.day AND b.day >= a.day - 56 AND dayofweek(b.day) = dayofweek(a.day) GROUP BY a.day, a.n HAVING count(b.day) = 8),
v AS (SELECT *, 5 * greatest(1, sqrt(expected), list_aggregate(list_transform(usual, lambda x: abs(x - expected)), 'median')) AS allowed FROM e)
SELECT a.day AS order_day, a.n AS order_count, expected AS expected_count, allowed AS allowed_deviation,
       CASE WHEN a.n < expected - allowed THEN 'gap' WHEN a.n > expected + allowed THEN 'peak' END AS anomaly
FROM a LEFT JOIN v ON a.day = v.day
"""

"""Reports on the click stream: how far shop sessions get, and who comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FUNNEL_STEPS = ("page_view", "add_to_cart", "checkout", "purchase")


def session_funnel(events: DataFrame) -> DataFrame:
    """Sessions that reach each funnel step, per month of the session's first event.

    A session reaches a step at its earliest event of that type at or after
    the time it reached the step before; other event types are ignored. Every
    month has all steps. Rates are NULL where nothing can be divided by.

    Each step joins only its own events to the sessions. All joins and
    aggregates use the session as key, so the sessions are shuffled once.
    """
    typed = events.select("session_id", "event_ts", F.lower(F.trim("event_type")).alias("step"))
    reached = typed.groupBy("session_id").agg(
        F.min("event_ts").alias("begin"),
        F.min(F.when(F.col("step") == FUNNEL_STEPS[0], F.col("event_ts"))).alias("at_1"))
    for n, step in enumerate(FUNNEL_STEPS[1:], 2):
        later = typed.where(F.col("step") == step).select(F.col("session_id").alias("id"), "event_ts")
        in_time = (F.col("session_id") == F.col("id")) & (F.col("event_ts") >= F.col(f"at_{n - 1}"))
        reached = reached.join(later, in_time, "left").groupBy("session_id").agg(
            *(F.min(c).alias(c) for c in reached.columns[1:]), F.min("event_ts").alias(f"at_{n}"))

    months = reached.groupBy(F.trunc(F.col("begin").cast("date"), "month").alias("session_month")).agg(
        *(F.count(f"at_{n}").alias(f"n_{n}") for n in range(1, len(FUNNEL_STEPS) + 1)))
    rows = [F.struct(F.lit(n).alias("step_number"), F.lit(step).alias("step"), F.col(f"n_{n}").alias("sessions"),
                     F.col(f"n_{max(n - 1, 1)}").alias("before"))
            for n, step in enumerate(FUNNEL_STEPS, 1)]
    return (months.select("session_month", "n_1", F.explode(F.array(*rows)).alias("r"))
            .select("session_month", "r.step_number", "r.step", "r.sessions",
                    (F.col("r.sessions") / F.nullif("n_1", F.lit(0))).alias("rate_from_start"),
                    (F.col("r.sessions") / F.nullif("r.before", F.lit(0))).alias("rate_from_previous")))


def user_retention(events: DataFrame) -> DataFrame:
    """Of the users first seen in a week, how many are active in each later week.

    Weeks start on Monday; events without a user are ignored. Every cohort has
    a row for each week up to the latest in the data, also where nobody came
    back. A user is reduced to the set of their weeks before the shuffle, so a
    very active one costs no more than others.
    """
    week = F.trunc(F.col("event_ts").cast("date"), "week")
    users = events.where("user_id is not null").groupBy("user_id").agg(F.collect_set(week).alias("weeks"))
    active = (users.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
              .groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active_users")))
    latest = active.select(F.max("week")).scalar()
    cohorts = active.where("week = cohort_week").select(
        "cohort_week", F.col("active_users").alias("cohort_users"),
        F.explode(F.sequence("cohort_week", latest, F.expr("interval 7 days"))).alias("week"))
    came = F.coalesce("active_users", F.lit(0))
    return cohorts.join(active, ["cohort_week", "week"], "left").select(
        "cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_since"), "cohort_users",
        came.cast("long").alias("active_users"), (came / F.col("cohort_users")).alias("retention_rate"))


SESSION_FUNNEL_SQL = """
WITH e AS (SELECT session_id, event_ts AS ts, lower(trim(event_type)) AS step FROM site_events),
s AS (SELECT session_id, min(ts) AS begin, min(ts) FILTER (WHERE step = 'page_view') AS t1 FROM e GROUP BY 1),
s2 AS (SELECT s.session_id, min(ts) AS t2 FROM s JOIN e ON s.session_id = e.session_id
       WHERE step = 'add_to_cart' AND ts >= t1 GROUP BY 1),
s3 AS (SELECT s2.session_id, min(ts) AS t3 FROM s2 JOIN e ON s2.session_id = e.session_id
       WHERE step = 'checkout' AND ts >= t2 GROUP BY 1),
s4 AS (SELECT s3.session_id, min(ts) AS t4 FROM s3 JOIN e ON s3.session_id = e.session_id
       WHERE step = 'purchase' AND ts >= t3 GROUP BY 1),
m AS (SELECT CAST(date_trunc('month', begin) AS DATE) AS month, count(t1) AS n1, count(t2) AS n2, count(t3) AS n3,
             count(t4) AS n4
      FROM s LEFT JOIN s2 USING (session_id) LEFT JOIN s3 USING (session_id) LEFT JOIN s4 USING (session_id)
      GROUP BY 1)
SELECT month, 1, 'page_view', n1, n1 / nullif(n1, 0), n1 / nullif(n1, 0) FROM m
UNION ALL SELECT month, 2, 'add_to_cart', n2, n2 / nullif(n1, 0), n2 / nullif(n1, 0) FROM m
UNION ALL SELECT month, 3, 'checkout', n3, n3 / nullif(n1, 0), n3 / nullif(n2, 0) FROM m
UNION ALL SELECT month, 4, 'purchase', n4, n4 / nullif(n1, 0), n4 / nullif(n3, 0) FROM m
"""

USER_RETENTION_SQL = """
WITH seen AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_ts) AS DATE) AS week
              FROM site_events WHERE user_id IS NOT NULL),
first_seen AS (SELECT user_id, min(week) AS cohort FROM seen GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS users FROM first_seen GROUP BY 1),
grid AS (SELECT cohort, users, CAST(unnest(generate_series(cohort, (SELECT max(week) FROM seen), INTERVAL 7 DAY))
                                    AS DATE) AS week FROM sizes)
SELECT g.cohort, CAST((g.week - g.cohort) // 7 AS INTEGER), any_value(g.users), count(s.user_id),
       count(s.user_id) / any_value(g.users)
FROM grid g LEFT JOIN (SELECT * FROM seen JOIN first_seen USING (user_id)) s ON s.cohort = g.cohort AND s.week = g.week
GROUP BY g.cohort, g.week
"""

"""Reports on what clients do over time, over the landed click topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.operators import access, clicks, visitors
from clicklens.plans.access import ACCESS_PARSE_CTES
from clicklens.plans.clicks import CLICK_PARSE_CTES
from clicklens.session import checkpoint_root
from clicklens.sources.tables import read_table


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return clicks.parsed_clicks(read_table(spark, tables_dir, "click_messages"))


def referrer_attribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per day, host and category, with clicks that name no host credited to the one that last brought the client."""
    return visitors.referrer_attribution(_parsed(spark, tables_dir))


def category_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves of clients between categories within their sessions."""
    return visitors.category_flow(_parsed(spark, tables_dir))


def concurrent_sessions_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most sessions open at one moment of each day."""
    return visitors.concurrent_sessions_daily(_parsed(spark, tables_dir))


def client_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each day's new clients click again on later days."""
    return visitors.client_retention(_parsed(spark, tables_dir))


def client_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity, traffic and favourite category of every client of the click topic and the web servers."""
    requests = access.parse_access_lines(read_table(spark, tables_dir, "access_lines"))
    return visitors.client_profiles(_parsed(spark, tables_dir), requests)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over ``click_messages`` and ``access_lines``, with plain windows over each client.
# ---------------------------------------------------------------------------

_ORDER = "ORDER BY event_time, msg_partition, msg_offset, line_no"

_SESSIONS_CTE = f"""
stepped AS (SELECT *, lag(event_time) OVER (PARTITION BY ip {_ORDER}) AS prev FROM kept),
sessions AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                        OVER (PARTITION BY ip {_ORDER} ROWS UNBOUNDED PRECEDING) AS sid FROM stepped)"""

REFERRER_ATTRIBUTION_JOB_SQL = f"""WITH {CLICK_PARSE_CTES},
credited AS (SELECT *, last_value(host IGNORE NULLS) OVER (PARTITION BY ip {_ORDER} ROWS UNBOUNDED PRECEDING) AS credited FROM hosts)
SELECT day, credited AS host, category_id, CAST(count(host) AS BIGINT) AS own_clicks,
       CAST(count(*) - count(host) AS BIGINT) AS carried_clicks
FROM credited GROUP BY ALL"""

CATEGORY_FLOW_SQL = f"""WITH {CLICK_PARSE_CTES}, {_SESSIONS_CTE},
moves AS (
  SELECT lag(category_id) OVER w AS from_category, category_id AS to_category FROM sessions WINDOW w AS (PARTITION BY ip, sid {_ORDER})
  UNION ALL
  SELECT arg_max(category_id, (event_time, msg_partition, msg_offset, line_no)), NULL FROM sessions GROUP BY ip, sid)
SELECT from_category, to_category, CAST(count(*) AS BIGINT) AS moves FROM moves GROUP BY ALL"""

CONCURRENT_SESSIONS_DAILY_SQL = f"""WITH {CLICK_PARSE_CTES}, {_SESSIONS_CTE},
spans AS (SELECT min(event_time) AS a, max(event_time) AS b FROM sessions GROUP BY ip, sid),
moments AS (
  SELECT a AS t FROM spans
  UNION SELECT unnest(generate_series(date_trunc('day', a) + INTERVAL 1 DAY, b, INTERVAL 1 DAY)) FROM spans),
counted AS (SELECT t, count(*) AS n FROM moments JOIN spans ON t BETWEEN a AND b GROUP BY t)
SELECT strftime(t, '%Y%m%d') AS day, CAST(max(n) AS BIGINT) AS peak_sessions, arg_max(t, (n, -epoch_us(t))) AS peak_at
FROM counted GROUP BY day"""

CLIENT_RETENTION_SQL = f"""WITH {CLICK_PARSE_CTES},
days AS (SELECT DISTINCT ip, strptime(day, '%Y%m%d')::DATE AS day FROM kept),
first AS (SELECT ip, min(day) AS first FROM days GROUP BY ip),
followed AS (SELECT first, CAST(day - first AS INTEGER) AS days_after, count(*) AS clients FROM days JOIN first USING (ip) GROUP BY ALL)
SELECT strftime(first, '%Y%m%d') AS first_day, days_after, CAST(clients AS BIGINT) AS clients,
       clients / (SELECT count(*) FROM first f WHERE f.first = followed.first) AS share
FROM followed"""


CLIENT_PROFILE_JOB_SQL = f"""
WITH clicked AS (WITH {CLICK_PARSE_CTES} SELECT ip, event_time AS t, category_id FROM kept),
asked AS (WITH {ACCESS_PARSE_CTES} SELECT ip, CAST(to_timestamp(epoch) AS TIMESTAMP) AS t, bytes FROM ok),
every AS (SELECT ip, t, category_id, NULL AS bytes FROM clicked UNION ALL SELECT ip, t, NULL, bytes FROM asked),
favourite AS (SELECT ip, arg_max(category_id, (n, -category_id)) AS top_category
              FROM (SELECT ip, category_id, count(*) AS n FROM clicked GROUP BY ALL) GROUP BY ip)
SELECT ip, CAST(count(category_id) AS BIGINT) AS clicks, CAST(count(bytes) AS BIGINT) AS requests,
       coalesce(sum(bytes), 0) AS total_bytes, min(t) AS first_seen, max(t) AS last_seen,
       CAST(count(DISTINCT date_trunc('day', t)) AS BIGINT) AS active_days, any_value(top_category) AS top_category
FROM every LEFT JOIN favourite USING (ip) GROUP BY ip"""

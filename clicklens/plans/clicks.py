"""Click reports over the landed click topic (``click_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.operators import clicks, counts, reports
from clicklens.sources.tables import read_table


def _parsed(spark: SparkSession, tables_dir: str, split_commas: bool = True) -> DataFrame:
    return clicks.parsed_clicks(read_table(spark, tables_dir, "click_messages"), split_commas)


def click_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every click line of every distinct message, with its 0-based position."""
    lines = clicks.split_messages(read_table(spark, tables_dir, "click_messages"))
    return clicks.dedupe_lines(lines)


def click_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted click lines as a typed table."""
    return clicks.click_table(_parsed(spark, tables_dir))


def click_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected click lines with their reason."""
    return clicks.click_rejects(_parsed(spark, tables_dir))


def click_line_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of lines kept, dropped and rejected."""
    return clicks.line_outcomes(_parsed(spark, tables_dir))


def click_referrer_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept clicks attributed to their referring host."""
    return clicks.referred_clicks(_parsed(spark, tables_dir), "day", "category_id").select(
        *clicks.LINE_KEY, "day", "host", "category_id"
    )


def category_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily kept clicks per category."""
    return counts.category_clicks(_parsed(spark, tables_dir))


def referrer_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily kept clicks per referring host and category."""
    return counts.referrer_clicks(_parsed(spark, tables_dir))


def category_clicks_whole_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily kept clicks per category when every message is one line (no comma splitting)."""
    return counts.category_clicks(_parsed(spark, tables_dir, split_commas=False))


def hourly_category_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept clicks per day, hour and category."""
    return reports.hourly_category_clicks(_parsed(spark, tables_dir))


def status_clicks_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted lines per day and status."""
    return reports.status_clicks_daily(_parsed(spark, tables_dir))


def category_clicks_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily clicks per category with per-day and overall subtotals."""
    return reports.category_clicks_rollup(counts.category_clicks(_parsed(spark, tables_dir)))


def top_categories_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most clicked categories of each day."""
    return reports.top_categories_daily(counts.category_clicks(_parsed(spark, tables_dir)))


def top_referrer_hosts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten referring hosts with the most kept clicks each day."""
    return reports.top_referrer_hosts_daily(_parsed(spark, tables_dir))


def referred_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept clicks, referred clicks and referred share per day and category."""
    return reports.referred_share_daily(_parsed(spark, tables_dir))


def distinct_ips_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct clicking IPs per day and category."""
    return reports.distinct_ips_daily(_parsed(spark, tables_dir))


def approx_distinct_ips_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct clicking IPs per day and category (HyperLogLog++)."""
    return reports.approx_distinct_ips_daily(_parsed(spark, tables_dir))


def new_ips_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New and returning clicking IPs per day."""
    return reports.new_ips_daily(_parsed(spark, tables_dir))


def heavy_ips_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IPs making at least one percent of a day's kept clicks."""
    return reports.heavy_ips_daily(_parsed(spark, tables_dir))


def ip_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of kept clicks per IP with a 30-minute inactivity gap."""
    return reports.ip_sessions(_parsed(spark, tables_dir))


def topic_landing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and repeated messages of each partition of the landed topic."""
    return clicks.topic_completeness(read_table(spark, tables_dir, "click_messages"))


def search_terms_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten search terms in referrers that brought the most kept clicks each day."""
    return reports.search_terms_daily(_parsed(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the landed ``click_messages`` table.  It
# restates the click rules with list functions instead of Spark expressions,
# so tests can compare the two independently written versions row by row.
# ---------------------------------------------------------------------------


def _split_sql(expr: str, pattern: str, delimiter: str) -> str:
    stripped = f"regexp_replace({expr}, '{pattern}+$', '')"
    return (
        f"(CASE WHEN {expr} = '' THEN [''] WHEN {stripped} = '' THEN []::VARCHAR[] "
        f"ELSE string_split({stripped}, {delimiter}) END)"
    )


def _int_sql(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS INTEGER) END)"


_CLICK_LINES_CTE = f"""
msgs AS (SELECT DISTINCT msg_partition, msg_offset, msg_time, value FROM click_messages WHERE value IS NOT NULL),
split AS (SELECT msg_partition, msg_offset, msg_time, {_split_sql("value", ",", "','")} AS parts FROM msgs),
lines AS (
  SELECT msg_partition, msg_offset, msg_time, CAST(i - 1 AS INTEGER) AS line_no, parts[i] AS line
  FROM (SELECT *, unnest(generate_series(1, len(parts))) AS i FROM split WHERE len(parts) > 0)
)"""

CLICK_PARSE_CTES = _CLICK_LINES_CTE + f""",
f1 AS (SELECT *, {_split_sql("line", chr(92) + "t", "chr(9)")} AS f FROM lines),
f2 AS (SELECT *, len(f) AS n, f[1] AS ip, f[2] AS t, {_split_sql("f[3]", " ", "' '")} AS req,
              f[4] AS referrer, {_int_sql("f[5]")} AS status FROM f1),
f3 AS (SELECT *, len(req) AS req_n, req[2] AS path, coalesce(starts_with(req[2], 'www'), false) AS www,
              {_int_sql(_split_sql("req[2]", "/", "'/'") + "[2]")} AS cat,
              CASE WHEN regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                        AND substr(t, 18, 2) < '60'
                   THEN try_strptime(t, '%Y-%m-%d %H:%M:%S') END AS event_time
       FROM f2),
parsed AS (
  SELECT msg_partition, msg_offset, msg_time, line_no, line, ip, event_time,
         substr(t, 1, 4) || substr(t, 6, 2) || substr(t, 9, 2) AS day,
         CAST(substr(t, 12, 2) AS INTEGER) AS hour,
         CASE WHEN www THEN cat ELSE 0 END AS category_id, status, referrer,
         CASE WHEN n < 5 THEN 'fields' WHEN req_n < 2 THEN 'request' WHEN www AND cat IS NULL THEN 'category'
              WHEN event_time IS NULL THEN 'time' WHEN status IS NULL THEN 'status' END AS reason
  FROM f3),
kept AS (SELECT * FROM parsed WHERE reason IS NULL AND category_id <> 0),
hosts AS (
  SELECT *, CASE WHEN len(hp) > 2 AND hp[2] <> '' THEN hp[2] END AS host
  FROM (SELECT *, {_split_sql("replace(referrer, '//', '/')", "/", "'/'")} AS hp FROM kept))"""

CLICK_LINES_SQL = f"WITH {_CLICK_LINES_CTE} SELECT msg_partition, msg_offset, line_no, line FROM lines"

CLICK_TABLE_SQL = f"""WITH {CLICK_PARSE_CTES}
SELECT msg_partition, msg_offset, line_no, ip, event_time, day, category_id, status, referrer
FROM parsed WHERE reason IS NULL"""

CLICK_REJECTS_SQL = f"""WITH {CLICK_PARSE_CTES}
SELECT msg_partition, msg_offset, line_no, line, reason FROM parsed WHERE reason IS NOT NULL"""

CLICK_LINE_OUTCOMES_SQL = f"""WITH {CLICK_PARSE_CTES}
SELECT outcome, CAST(count(*) AS BIGINT) AS lines FROM (
  SELECT CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN category_id = 0 THEN 'dropped' ELSE 'kept' END AS outcome
  FROM parsed) GROUP BY outcome"""

CLICK_REFERRER_HOSTS_SQL = f"""WITH {CLICK_PARSE_CTES}
SELECT msg_partition, msg_offset, line_no, day, host, category_id FROM hosts WHERE host IS NOT NULL"""

CATEGORY_CLICKS_SQL = f"""WITH {CLICK_PARSE_CTES}
SELECT day, category_id, CAST(count(*) AS BIGINT) AS click_count FROM kept GROUP BY day, category_id"""

REFERRER_CLICKS_SQL = f"""WITH {CLICK_PARSE_CTES}
SELECT day, host, category_id, CAST(count(*) AS BIGINT) AS search_click_count
FROM hosts WHERE host IS NOT NULL GROUP BY day, host, category_id"""

CATEGORY_CLICKS_WHOLE_MESSAGES_SQL = CATEGORY_CLICKS_SQL.replace(
    _split_sql("value", ",", "','"), "[value]"
)

HOURLY_CATEGORY_CLICKS_SQL = f"""WITH {CLICK_PARSE_CTES}
SELECT day, hour, category_id, CAST(count(*) AS BIGINT) AS click_count FROM kept GROUP BY ALL"""

STATUS_CLICKS_DAILY_SQL = f"""WITH {CLICK_PARSE_CTES}
SELECT day, status, CAST(count(*) AS BIGINT) AS lines FROM parsed WHERE reason IS NULL GROUP BY ALL"""

CATEGORY_CLICKS_ROLLUP_SQL = f"""WITH {CLICK_PARSE_CTES}
SELECT 'day_category' AS level, day, category_id, CAST(count(*) AS BIGINT) AS click_count FROM kept GROUP BY day, category_id
UNION ALL SELECT 'day', day, NULL, CAST(count(*) AS BIGINT) FROM kept GROUP BY day
UNION ALL SELECT 'all', NULL, NULL, CAST(count(*) AS BIGINT) FROM kept"""

TOP_CATEGORIES_DAILY_SQL = f"""WITH {CLICK_PARSE_CTES}
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY click_count DESC, category_id) AS INTEGER) AS rank,
       category_id, click_count
FROM (SELECT day, category_id, CAST(count(*) AS BIGINT) AS click_count FROM kept GROUP BY ALL) QUALIFY rank <= 5"""

TOP_REFERRER_HOSTS_DAILY_SQL = f"""WITH {CLICK_PARSE_CTES}
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY clicks DESC, host) AS INTEGER) AS rank, host, clicks
FROM (SELECT day, host, CAST(count(*) AS BIGINT) AS clicks FROM hosts WHERE host IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 10"""

REFERRED_SHARE_DAILY_SQL = f"""WITH {CLICK_PARSE_CTES}
SELECT day, category_id, CAST(count(*) AS BIGINT) AS clicks, CAST(count(host) AS BIGINT) AS referred_clicks,
       count(host) / count(*) AS share
FROM hosts GROUP BY ALL"""

DISTINCT_IPS_DAILY_SQL = f"""WITH {CLICK_PARSE_CTES}
SELECT day, category_id, CAST(count(DISTINCT ip) AS BIGINT) AS distinct_ips FROM kept GROUP BY ALL"""

NEW_IPS_DAILY_SQL = f"""WITH {CLICK_PARSE_CTES},
ipd AS (SELECT DISTINCT ip, day FROM kept),
first AS (SELECT ip, min(day) AS first_day FROM ipd GROUP BY ip)
SELECT day, CAST(count(*) FILTER (WHERE day = first_day) AS BIGINT) AS new_ips,
       CAST(count(*) FILTER (WHERE day <> first_day) AS BIGINT) AS returning_ips
FROM ipd JOIN first USING (ip) GROUP BY day"""

HEAVY_IPS_DAILY_SQL = f"""WITH {CLICK_PARSE_CTES},
per_ip AS (SELECT day, ip, CAST(count(*) AS BIGINT) AS clicks FROM kept GROUP BY ALL),
per_day AS (SELECT day, sum(clicks) AS total FROM per_ip GROUP BY day)
SELECT day, ip, clicks, clicks / total AS share FROM per_ip JOIN per_day USING (day) WHERE clicks * 100 >= total"""

IP_SESSIONS_SQL = f"""WITH {CLICK_PARSE_CTES},
ordered AS (SELECT ip, event_time, category_id,
                   lag(event_time) OVER (PARTITION BY ip ORDER BY event_time) AS prev FROM kept),
marked AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                        OVER (PARTITION BY ip ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM ordered)
SELECT ip, min(event_time) AS session_start, max(event_time) AS session_end, CAST(count(*) AS BIGINT) AS clicks,
       CAST(count(DISTINCT category_id) AS BIGINT) AS categories
FROM marked GROUP BY ip, sid"""

CLICK_COUNTERS_SQL = f"""WITH {CLICK_PARSE_CTES}
SELECT 'category' AS counter, day, CAST(NULL AS VARCHAR) AS host, category_id, CAST(count(*) AS BIGINT) AS total
FROM kept GROUP BY day, category_id
UNION ALL
SELECT 'referrer', day, host, category_id, CAST(count(*) AS BIGINT) FROM hosts WHERE host IS NOT NULL GROUP BY ALL"""

LATE_CLICKS_SQL = f"""WITH {CLICK_PARSE_CTES}
SELECT day, strftime(msg_time, '%Y%m%d') AS arrival_day, CAST(count(*) AS BIGINT) AS clicks FROM kept GROUP BY ALL"""

MESSAGE_DEDUP_SQL = "SELECT DISTINCT msg_offset, msg_partition, msg_time, msg_key, value FROM click_messages"

TOPIC_LANDING_AUDIT_SQL = """
SELECT msg_partition, CAST(count(DISTINCT msg_offset) AS BIGINT) AS messages,
       CAST(count(*) - count(DISTINCT msg_offset) AS BIGINT) AS copies, max(msg_offset) AS last_offset,
       CAST(max(msg_offset) + 1 - count(DISTINCT msg_offset) AS BIGINT) AS missing,
       min(msg_time) AS first_time, max(msg_time) AS last_time
FROM click_messages GROUP BY msg_partition"""

COUNTER_RECONCILE_SQL = f"""WITH {CLICK_PARSE_CTES},
eff AS (SELECT writer_id, batch_id, counter, day, host, category_id, arg_max(amount, (written_at, amount)) AS amount
        FROM counter_increments WHERE starts_with(writer_id, 'clickstream-') GROUP BY ALL),
stored AS (SELECT day, category_id, CAST(sum(amount) AS BIGINT) AS stored FROM eff WHERE counter = 'category' GROUP BY ALL),
recount AS (SELECT day, category_id, CAST(count(*) AS BIGINT) AS recount FROM kept GROUP BY ALL)
SELECT coalesce(s.day, r.day) AS day, coalesce(s.category_id, r.category_id) AS category_id,
       coalesce(s.stored, 0) AS stored, coalesce(r.recount, 0) AS recount
FROM stored s FULL JOIN recount r ON s.day = r.day AND s.category_id = r.category_id
WHERE coalesce(s.stored, 0) <> coalesce(r.recount, 0)"""

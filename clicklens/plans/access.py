"""Traffic reports and jobs over landed access-log lines (``access_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators import access
from clicklens.sources.tables import read_table


def _parsed(spark: SparkSession, tables_dir: str, times: bool = False) -> DataFrame:
    return access.parse_access_lines(read_table(spark, tables_dir, "access_lines"), times)


def access_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted lines as (file_name, line_no, ip, bytes)."""
    return access.accepted(_parsed(spark, tables_dir), "ip", "bytes")


def access_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines with reason ``fields`` or ``bytes``."""
    return access.rejected(_parsed(spark, tables_dir))


def traffic_by_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total bytes per client IP (``ip, sum``)."""
    return access.traffic_by_ip(_parsed(spark, tables_dir))


def traffic_by_ip_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and bytes per IP and UTC day."""
    return access.traffic_by_ip_day(_parsed(spark, tables_dir, times=True))


def traffic_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and bytes per status text."""
    return access.traffic_by(_parsed(spark, tables_dir), "status")


def path_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and bytes per requested path."""
    return access.traffic_by(_parsed(spark, tables_dir), "path")


def hourly_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, bytes and 5xx errors per UTC hour."""
    return access.hourly_requests(_parsed(spark, tables_dir, times=True))


def traffic_top_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 IPs with the most traffic, ranked."""
    return access.top_ips(access.traffic_by_ip(_parsed(spark, tables_dir)), 20)


def approx_bytes_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 of response bytes per status."""
    return access.bytes_quantiles(_parsed(spark, tables_dir))


def traffic_anomaly_ip_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which an IP moved over ten times its median daily traffic."""
    return access.anomaly_days(access.traffic_by_ip_day(_parsed(spark, tables_dir, times=True)))


def bandwidth_billing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billable bandwidth of every web server per month, by the 95th percentile of its five-minute traffic."""
    return access.billable_bandwidth(_parsed(spark, tables_dir, times=True))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over ``access_lines``.
# ---------------------------------------------------------------------------

ACCESS_PARSE_CTES = r"""
lines AS (SELECT DISTINCT file_name, line_no, value FROM access_lines),
s AS (SELECT *, CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS p FROM lines),
t AS (SELECT *, len(p) AS n, p[1] AS ip, p[9] AS status, p[7] AS path,
             CASE WHEN regexp_full_match(p[10], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                       AND isfinite(TRY_CAST(p[10] AS DOUBLE)) THEN TRY_CAST(p[10] AS DOUBLE) END AS bytes,
             CASE WHEN regexp_full_match(p[4], '\[[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                       AND regexp_full_match(p[5], '[+-][0-9]{4}\]') AND substr(p[4], 20, 2) < '60'
                  THEN epoch(try_strptime(substr(p[4], 2), '%d/%b/%Y:%H:%M:%S'))
                       - (CASE WHEN substr(p[5], 1, 1) = '-' THEN -1 ELSE 1 END)
                         * (CAST(substr(p[5], 2, 2) AS INTEGER) * 3600 + CAST(substr(p[5], 4, 2) AS INTEGER) * 60)
             END AS epoch
      FROM s),
ok AS (SELECT * FROM t WHERE n >= 10 AND bytes IS NOT NULL),
timed AS (SELECT *, strftime(to_timestamp(epoch), '%Y%m%d') AS day FROM ok WHERE epoch IS NOT NULL)"""

ACCESS_TABLE_SQL = f"WITH {ACCESS_PARSE_CTES} SELECT file_name, line_no, ip, bytes FROM ok"

ACCESS_REJECTS_SQL = f"""WITH {ACCESS_PARSE_CTES}
SELECT file_name, line_no, value AS line, CASE WHEN n < 10 THEN 'fields' ELSE 'bytes' END AS reason
FROM t WHERE n < 10 OR bytes IS NULL"""

TRAFFIC_BY_IP_SQL = f"WITH {ACCESS_PARSE_CTES} SELECT ip, sum(bytes) AS sum FROM ok GROUP BY ip"

TRAFFIC_BY_IP_DAY_SQL = f"""WITH {ACCESS_PARSE_CTES}
SELECT ip, day, CAST(count(*) AS BIGINT) AS requests, sum(bytes) AS total_bytes FROM timed GROUP BY ip, day"""

TRAFFIC_BY_STATUS_SQL = f"""WITH {ACCESS_PARSE_CTES}
SELECT status, CAST(count(*) AS BIGINT) AS requests, sum(bytes) AS total_bytes FROM ok GROUP BY status"""

PATH_TRAFFIC_SQL = f"""WITH {ACCESS_PARSE_CTES}
SELECT path, CAST(count(*) AS BIGINT) AS requests, sum(bytes) AS total_bytes FROM ok GROUP BY path"""

HOURLY_REQUESTS_SQL = f"""WITH {ACCESS_PARSE_CTES}
SELECT CAST(to_timestamp(floor(epoch / 3600) * 3600) AS TIMESTAMP) AS hour_start, CAST(count(*) AS BIGINT) AS requests,
       sum(bytes) AS total_bytes,
       CAST(count(*) FILTER (WHERE regexp_full_match(status, '[+-]?[0-9]+')
                             AND TRY_CAST(status AS INTEGER) BETWEEN 500 AND 599) AS BIGINT) AS errors
FROM timed GROUP BY 1"""

TRAFFIC_TOP_IPS_SQL = f"""WITH {ACCESS_PARSE_CTES}
SELECT CAST(row_number() OVER (ORDER BY sum DESC, ip) AS INTEGER) AS rank, ip, sum
FROM (SELECT ip, sum(bytes) AS sum FROM ok GROUP BY ip) QUALIFY rank <= 20"""

TRAFFIC_ANOMALY_IP_DAYS_SQL = f"""WITH {ACCESS_PARSE_CTES},
daily AS (SELECT ip, day, sum(bytes) AS total_bytes FROM timed GROUP BY ip, day),
med AS (SELECT ip, median(total_bytes) AS median_bytes FROM daily GROUP BY ip HAVING count(*) >= 7)
SELECT ip, day, total_bytes, median_bytes FROM daily JOIN med USING (ip) WHERE total_bytes > 10 * median_bytes"""

BANDWIDTH_BILLING_JOB_SQL = f"""WITH {ACCESS_PARSE_CTES},
slots AS (SELECT regexp_extract(file_name, '^(.*)/', 1, 's') AS server, substr(day, 1, 6) AS month,
                 CAST(floor(epoch / 300) AS BIGINT) AS slot, sum(bytes) AS bytes FROM timed GROUP BY ALL),
months AS (SELECT DISTINCT server, month, strptime(month || '01', '%Y%m%d') AS first FROM slots),
every AS (SELECT server, month, unnest(range(CAST(epoch(first) / 300 AS BIGINT), CAST(epoch(first + INTERVAL 1 MONTH) / 300 AS BIGINT))) AS slot
          FROM months),
ranked AS (SELECT server, month, coalesce(bytes, 0) AS bytes, count(*) OVER (PARTITION BY server, month) AS n,
                  row_number() OVER (PARTITION BY server, month ORDER BY coalesce(bytes, 0) DESC) AS place
           FROM every LEFT JOIN slots USING (server, month, slot))
SELECT server, month, sum(bytes) AS total_bytes, max(bytes) AS peak_bytes, max(bytes) FILTER (WHERE place > n * 5 // 100) AS billed_bytes
FROM ranked GROUP BY server, month"""

ACCESS_LANDING_SQL = f"""WITH {ACCESS_PARSE_CTES}
SELECT file_name, line_no, ip, CASE WHEN epoch IS NOT NULL THEN strftime(to_timestamp(epoch), '%Y%m%d') END AS day,
       status, bytes
FROM ok"""

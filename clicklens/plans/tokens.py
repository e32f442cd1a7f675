"""Token frequency reports over landed comma-separated lines (``token_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators import sketches, tokens
from clicklens.sources.tables import read_table


def _tokens(spark: SparkSession, tables_dir: str, *keep: str) -> DataFrame:
    return tokens.tokenize(tokens.distinct_lines(read_table(spark, tables_dir, "token_lines")), *keep)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every distinct token."""
    return tokens.token_counts(_tokens(spark, tables_dir))


def token_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent tokens, ranked."""
    return tokens.top_tokens(tokens.token_counts(_tokens(spark, tables_dir)), 100)


def token_counts_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every token within each file."""
    return tokens.token_counts(_tokens(spark, tables_dir, "file_name"), "file_name")


def token_relevance_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each token sets its file apart from the rest of the corpus."""
    return tokens.token_relevance(token_counts_by_file(spark, tables_dir))


def approx_token_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens making at least 0.1% of all occurrences, found with bounded memory."""
    hitters = sketches.heavy_hitters(_tokens(spark, tables_dir), "token", min_fraction=0.001, error_fraction=0.0001)
    return hitters.select("token", F.col("est").alias("est_count"))


def approx_distinct_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct tokens per file and (file_name null) overall.

    Repeated lines cannot add a distinct token, so no line de-duplication is
    needed; the sketches merge map-side before the shuffle.
    """
    toks = tokens.tokenize(read_table(spark, tables_dir, "token_lines"), "file_name")
    return toks.rollup("file_name").agg(F.approx_count_distinct("token", 0.01).cast("long").alias("est_distinct"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over ``token_lines``.
# ---------------------------------------------------------------------------

_TOKENS_CTE = """
lines AS (SELECT DISTINCT file_name, line_no, value FROM token_lines),
s AS (SELECT file_name, line_no, CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
                             ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS parts FROM lines),
toks AS (SELECT file_name, line_no, unnest(parts) AS token FROM s)"""

TOKEN_COUNTS_SQL = f"WITH {_TOKENS_CTE} SELECT token, CAST(count(*) AS BIGINT) AS token_count FROM toks GROUP BY token"

TOKEN_TOP_K_SQL = f"""WITH {_TOKENS_CTE}
SELECT CAST(row_number() OVER (ORDER BY token_count DESC, token) AS INTEGER) AS rank, token, token_count
FROM (SELECT token, CAST(count(*) AS BIGINT) AS token_count FROM toks GROUP BY token) QUALIFY rank <= 100"""

TOKEN_COUNTS_BY_FILE_SQL = f"""WITH {_TOKENS_CTE}
SELECT file_name, token, CAST(count(*) AS BIGINT) AS token_count FROM toks GROUP BY file_name, token"""

TOKEN_INDEX_SQL = f"""WITH {_TOKENS_CTE}
SELECT token, file_name, list(DISTINCT line_no ORDER BY line_no) AS line_nos FROM toks GROUP BY token, file_name"""

TOKEN_RELEVANCE_BY_FILE_SQL = f"""WITH {_TOKENS_CTE},
counts AS (SELECT file_name, token, CAST(count(*) AS BIGINT) AS token_count FROM toks GROUP BY ALL),
holding AS (SELECT token, CAST(count(*) AS BIGINT) AS file_count FROM counts GROUP BY token)
SELECT file_name, token, token_count, file_count,
       token_count * ln((SELECT count(DISTINCT file_name) FROM counts) / file_count) AS score
FROM counts JOIN holding USING (token)"""

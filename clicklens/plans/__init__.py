"""Entry points that run a job or report over a folder of landed tables.

Each function takes ``(spark, tables_dir)``: the folder holding the landed
Parquet tables (``click_messages.parquet``, ``access_lines.parquet``, ...).
"""

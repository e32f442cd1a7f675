"""clicklens: web-log and click-stream analytics on Spark DataFrames.

The package turns raw click messages, access-log lines and comma-separated text
into typed tables, keeps restart-safe counter tables, and builds daily reports,
sketches and streaming jobs on top of them.  Everything is a DataFrame
transformation; I/O lives in ``clicklens.sources`` and the end-to-end entry
points that take a table folder live in ``clicklens.plans``.
"""

__version__ = "0.1.0"

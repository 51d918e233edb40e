"""eventide: event-stream analytics on Spark.

Per-key running totals, tumbling/sliding/session/count windows, watermark
lateness, threshold alerts, dimension enrichment, word counts with retraction
changelogs and resumable ingestion, written as DataFrame functions that run on
batch tables and, where Spark allows, on streams.
"""

__version__ = "0.1.0"

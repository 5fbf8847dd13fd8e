"""Hiring analytics on Spark.

Loads CSV history into typed tables, validates and ingests JSON insert requests
with their rejects and outcomes, backs tables up to immutable Avro snapshots and
restores them, and reports on hiring, all as DataFrame / Spark SQL / Structured
Streaming jobs.
"""

__all__ = ["session", "specs", "warehouse"]

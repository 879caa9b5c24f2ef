"""edupulse: a learning-platform analytics back end on Apache Spark.

Batch side: raw JSON log lines are cleaned into typed tables (personal data
masked, bad lines quarantined), joined into member and quiz wide tables and
dimensions, folded into a type-2 payment history, and summarised into daily
reports that can be exported to a relational database.

Streaming side: registration counts, knowledge-point mastery, a page funnel
with clicks per province, video watch time with replays counted once, and an
archive of every raw message.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so the same code runs on a static table or on a
Structured Streaming source.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

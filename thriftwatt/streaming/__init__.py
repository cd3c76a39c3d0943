"""Structured Streaming jobs.

Each job is constructed with an output location. `start` returns its active queries, to pass to
`running.wait_for`, and `read` returns the current result at any time. Restarting a job with the same
location resumes it from its checkpoint.

Rows can arrive months late and must not be dropped, so no watermark could ever evict state from
Spark's state store. These jobs keep their state in stored tables partitioned by period instead.
A batch updates only the partitions it has rows for, and each table commits the batch ID with the
data, so replaying a batch after a restart is idempotent.
"""

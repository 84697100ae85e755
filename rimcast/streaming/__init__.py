"""Structured Streaming jobs that incrementally update tables under ``live/`` as files arrive.

Each job processes all new input since its last run in micro-batches, then stops and returns its
table, so it can be scheduled as often as needed. Results are independent of arrival order and batch
boundaries, and late data is never dropped. Every write is tagged with its batch ID, so replaying a
batch after a restart is idempotent. If an input is overwritten rather than appended to, the next
run performs a full refresh.
"""

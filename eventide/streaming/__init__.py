"""Continuous forms of the jobs, on Structured Streaming.

Every job reads its log as a stream, keeps its progress and state under the
checkpoint folder and writes idempotently, so a stop and restart neither loses
nor repeats output.  Run with ``availableNow`` the job consumes everything
present and returns its result table.
"""

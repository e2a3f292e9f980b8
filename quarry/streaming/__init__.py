"""Structured Streaming versions of the jobs.

Every streaming job keeps its progress in a checkpoint folder and writes its output
so that replaying a micro-batch after a failure replaces, rather than repeats, that
batch's rows: either through the exactly-once file sink or through ``foreachBatch``
writes into a ``batch_id`` partition that is overwritten on replay.
"""

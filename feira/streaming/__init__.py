"""Structured Streaming versions of the cleaning and revenue jobs.

Raw extracts arrive as append-only streams of files.  Exact duplicates are
removed with streaming ``dropDuplicates`` (state in the state store), lines
wait for their order in a stream-stream join, and every sink is either the
exactly-once file sink or a ``foreachBatch`` writer whose output for a batch
is replaced, never appended twice, when the batch is replayed after a restart.
"""

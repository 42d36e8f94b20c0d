"""Structured Streaming jobs: incremental views, hourly counts, the live course ranking,
running keyword counts and log summaries.

Every job reads its source as a file stream, keeps progress in a checkpoint
folder and writes through ``foreachBatch`` sinks that commit each micro-batch
at most once, so a stopped job restarted on the same folders neither skips nor
double-counts a record.
"""

"""Structured Streaming jobs over the trip-event topic.

Every job keeps a checkpoint, so a restart resumes where the last committed
micro-batch ended. Sinks are either Spark's file sink (exactly-once through
its commit log) or ``foreachBatch`` writers that replace the files of a
batch on replay, which makes a re-run batch harmless.
"""

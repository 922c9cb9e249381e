"""Structured Streaming jobs over delivered files.

Every job checkpoints its progress; a restart from the checkpoint resumes
after the last committed micro-batch.  Sinks are idempotent per batch id, so
a batch that is replayed after a failure changes nothing.
"""

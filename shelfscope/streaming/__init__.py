"""Structured Streaming versions of the ingest and merge jobs.

Each job reads a table folder as a file stream, processes micro-batches with
``foreachBatch`` and stores what a batch produces in folders named by its
batch id. A batch whose output is already committed is skipped, and the
query's checkpoint records progress, so a stop and restart at any point
resumes without loss and without counting any batch twice.
"""

"""Structured Streaming jobs of the lake.

Each job reads new files from a folder, applies the same DataFrame operators as
the batch job, and writes to a sink with a checkpoint, so a restart continues
where the last committed micro-batch ended and no file is processed twice.
"""

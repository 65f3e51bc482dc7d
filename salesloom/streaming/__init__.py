"""Structured Streaming versions of the landing jobs.

Landed files arrive as a stream of ``(file_path, received_at, content)`` rows
(Parquet files appended to an arrivals folder as deliveries come in). Each
micro-batch is processed with the same per-file logic as the batch jobs.
Batch outputs are written under a ``batch=<id>`` folder that a replayed batch
overwrites, and progress lives in the query's checkpoint, so a stop and
restart neither loses nor repeats a file.
"""

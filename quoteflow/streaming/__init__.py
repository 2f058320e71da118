"""Structured Streaming jobs built from the batch operators.

Every job reads a file stream with a checkpoint and does its work in
``foreachBatch``. Writes inside a batch are idempotent (per-batch partitions
are overwritten, keyed tables are upserted by version), so a batch replayed
after a failure or restart changes nothing.
"""

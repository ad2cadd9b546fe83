"""Incremental jobs on Structured Streaming: store syncs and continuously updated daily tables.

Landed rows arrive as files in a landing folder; each job reads them with a
file stream, keeps its progress in a checkpoint, and writes through
``foreachBatch`` into a folder per micro-batch, so a replayed batch replaces
its own output instead of duplicating it.
"""

"""Structured Streaming pipelines: sources, idempotent sinks, and the jobs.

Every pipeline keeps its state in a checkpoint folder and writes through
``foreachBatch`` into a history keyed by batch id, so a batch replayed after a
failure or restart overwrites its own output instead of adding to it.  The
final answer of a finished stream is read back from that history.
"""

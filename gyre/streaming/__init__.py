"""Structured Streaming loads over landing folders (``foreachBatch`` + checkpoints)."""

"""Continuous versions of the pipeline on Structured Streaming.

Every query writes through a checkpoint in shared storage, so a stopped or failed
query restarts where it left off, without losing or repeating rows.
"""

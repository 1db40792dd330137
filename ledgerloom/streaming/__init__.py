"""Structured Streaming jobs that keep store tables current as responses and staged facts arrive.

Each ``start_*`` function takes a store and a streaming DataFrame and returns the running query.
Checkpoints are saved in the store, so a restarted job resumes where it stopped, and every sink is
idempotent when a batch is replayed. Late data is never dropped.
"""

"""Streaming forms of the jobs: per-record state functions, sinks that write
each micro-batch exactly once, and checkpointed, restartable queries."""

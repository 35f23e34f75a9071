"""Structured Streaming jobs: incremental model loads and running totals that survive restarts.

Every job keeps its progress in a checkpoint folder (which must be on shared storage) and
writes its output idempotently, so a stop, a crash or a retried micro-batch neither loses nor
double-counts input.
"""

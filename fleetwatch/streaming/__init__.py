"""Structured Streaming forms of the jobs.

Each job takes streaming DataFrames (see ``fleetwatch.sources.streams``),
keeps its progress and state in a checkpoint folder, and writes to a sink
that tolerates a replayed micro-batch, so a restart neither loses nor
double-counts input.
"""

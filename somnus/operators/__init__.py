"""Reusable DataFrame operators: incremental loading, validation, ordered
sequences, lookups, sinks, data checks, quantiles, graph and similarity."""

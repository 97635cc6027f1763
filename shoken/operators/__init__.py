"""Reusable DataFrame operators: dedup, geo search, ranking, graph, keys, masking."""

"""Reusable DataFrame operators: dictionary matching, deduplication, top-k, quantiles, upserts."""

"""DataFrame operators: dedupe, keyed merges, lookup enrichment, profiling."""

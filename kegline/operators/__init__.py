"""DataFrame operators: contracts, lookups, dedup, aggregates, history and reports."""

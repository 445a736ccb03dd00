"""DataFrame operators: merging, running positions, round trips, deduplication and checks."""

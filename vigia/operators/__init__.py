"""Table operators: keep-last, run alignment, lookups and JSON records."""

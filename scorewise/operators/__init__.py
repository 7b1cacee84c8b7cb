"""General DataFrame operators: latest version per key, dense histograms,
keyed counts, skew-safe joins and multiset table diffs."""

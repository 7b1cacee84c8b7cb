"""Sources and sinks: stored tables, landed JSON trees, file listings and CSV."""

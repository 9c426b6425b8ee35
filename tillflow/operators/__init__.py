"""DataFrame operators: cleaning, merges, dimensions, facts, reports, anomalies, quality."""

"""Statistical models of registration counts, fitted with Spark aggregations."""

"""Statistical models of demand and customers. Spark aggregates the facts, keeping models small."""

"""Statistical models of prices and delays, fitted and applied with Spark aggregations."""

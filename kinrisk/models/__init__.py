"""Statistical models, fitted from sums that Spark computes over aggregated person-time."""

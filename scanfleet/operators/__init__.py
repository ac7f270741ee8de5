"""DataFrame-in, DataFrame-out operators over reports and stored tables."""

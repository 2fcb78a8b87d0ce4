"""DataFrame-to-DataFrame operators, grouped by the feed they serve."""

"""Reports on demand and on the health of the feature tables."""

"""DataFrame-to-DataFrame operators over the census tables."""

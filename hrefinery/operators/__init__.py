"""DataFrame transformations for extraction, enrichment and metrics."""

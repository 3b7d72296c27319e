"""DataFrame operators: dedup, enrichment, merge, staging, drift, quality, business."""

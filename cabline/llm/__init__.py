"""Training-data operators: scans, filters, near and exact deduplication,
quality scoring, mixing and tokenized output for large document corpora."""

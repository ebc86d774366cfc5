"""DataFrame-to-DataFrame operators: feed parsing, staging, quality, warehouse, marts."""

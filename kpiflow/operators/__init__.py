"""DataFrame operators: quality checks, enrichment, KPIs, growth, feed parsing, graph and model."""

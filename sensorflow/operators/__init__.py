"""DataFrame → DataFrame operators: typing, enrichment, registry maintenance, aggregates, sketches."""

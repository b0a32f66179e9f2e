"""Table-level operators: cleaning, deduplication, joins, aggregates, ranking,
generation and data-quality checks."""

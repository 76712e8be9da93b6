"""DataFrame-to-DataFrame operators: filters, totals, joins, partitioning, reuse, generation."""

"""DataFrame-to-DataFrame operators: changelog tables, counts, joins, payloads."""

"""DataFrame-to-DataFrame operators: filters, joins, aggregations, profiles."""

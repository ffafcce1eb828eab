"""DataFrame-in, DataFrame-out operators: ranking, ordered neighbours, event
windows, sampling, joins, aggregates and set operations."""

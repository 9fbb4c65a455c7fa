"""Generic DataFrame operators: ranking, sequences, joins, aggregates, layout, sampling, user code."""

"""DataFrame operators: curation, dedup, analytics, movement, joins, changes, reshaping."""

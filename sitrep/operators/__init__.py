"""DataFrame operators for entity-by-date reporting: cleaning, aggregates, joins, windows, ordering, reshaping."""

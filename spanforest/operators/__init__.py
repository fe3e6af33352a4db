"""Table operators on arcs and vertices: filters, joins and aggregations."""

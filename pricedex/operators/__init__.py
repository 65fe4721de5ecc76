"""DataFrame operators: filters, key resolution, joins, changes and integrity checks."""

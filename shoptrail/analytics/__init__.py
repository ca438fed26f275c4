"""Shop analytics as DataFrame transformations, independent of table names and paths."""

"""DataFrame operators of the catalog sync: pure functions from tables to tables."""

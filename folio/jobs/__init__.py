"""Job entry points: one function of (spark, tables_dir) per catalog query."""

"""Reports on the health of feeds, tables and services."""

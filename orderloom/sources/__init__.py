"""Data sources and sinks: tables, snapshots, the shop API, the warehouse and databases."""

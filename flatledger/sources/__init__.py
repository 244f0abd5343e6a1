"""Data sources and storage: input tables, CSV snapshots and the warehouse."""

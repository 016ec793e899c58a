"""Warehouse validation, raw table profiling and audits. Checks return their findings."""

"""Generic DataFrame operators: projections, profiling aggregates, checks and matching joins."""

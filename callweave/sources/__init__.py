"""Data sources and sinks: input tables, landing files and persisted tables."""

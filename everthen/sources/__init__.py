"""Data sources and sinks: entity rows, offline sources and persisted tables."""

"""Data sources and sinks: input tables, lake tables, the HTTP API and databases."""

"""Data sources and sinks: input tables, stored tables, text archives and the web."""

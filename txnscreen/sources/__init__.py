"""Data sources and sinks: input tables, raw transfer files and the screening store."""

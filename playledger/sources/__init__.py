"""Data sources and sinks: raw feeds, stored tables, exports and SQL views."""

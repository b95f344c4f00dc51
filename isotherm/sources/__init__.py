"""Data sources and sinks: topics, the station catalog and stored tables."""

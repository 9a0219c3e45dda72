"""Data sources and sinks: input schemas, model publishing and table storage."""

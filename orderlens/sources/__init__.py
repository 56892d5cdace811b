"""Source tables (declared schemas, readers) and validated sinks."""

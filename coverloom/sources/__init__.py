"""Data sources and sinks: endpoints, table directories, table stores and work tables."""

"""Data sources and sinks: tables, directory trees, the content store and file formats."""

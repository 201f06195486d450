"""Reading and writing tables: declared-schema scans, captured pages, sinks."""

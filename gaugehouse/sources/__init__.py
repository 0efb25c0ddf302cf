"""Data sources and sinks: landing files, stored tables, the catalog, databases and text files."""

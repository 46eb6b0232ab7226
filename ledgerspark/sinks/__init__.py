"""Sinks for reports, stored tables, workbooks and a relational database. Existing files are never overwritten."""

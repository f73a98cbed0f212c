"""Sinks: versioned tables with atomic commits, and JDBC writes to a relational database."""

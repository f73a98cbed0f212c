"""Readers for input tables and source files: the two sales feeds and the customer exports."""

"""Readers and writers for tables, file directories, databases, reports and job outputs."""

"""Readers and writers: named tables, landed files, layers and JDBC."""

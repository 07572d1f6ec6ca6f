"""Readers and writers: source tables, CSV extract lines, JDBC and layer tables."""

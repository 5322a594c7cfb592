"""Readers and writers: topics, archives, databases, CSV files and output tables."""

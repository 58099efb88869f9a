"""Readers and writers: input tables, landed JSON, CSV and text files, and versioned outputs."""

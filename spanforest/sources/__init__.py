"""Readers and writers: adjacency text, stored Parquet graphs, derived graphs."""

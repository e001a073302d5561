"""Readers and writers: typed table loading, CSV files and delivered landing files."""

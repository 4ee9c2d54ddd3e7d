"""Readers and writers: snapshot files, label CSV files and warehouse tables."""

"""Readers and writers: tick CSV files, the message log, the document store and snapshots."""

"""Readers and writers: declared-schema table scans, topics, archives."""

"""Readers and writers: CSV deliveries, snapshots, documents, the run log and atomically replaced tables."""

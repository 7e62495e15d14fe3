"""Readers and writers: the table folder, CSV exports and the snapshot store."""

"""Readers and writers: the platform's tables, text files, CSV exports and report lines."""

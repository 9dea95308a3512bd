"""Readers and writers: stored tables, raw CSV lines, single-file CSV exports."""

"""Readers and writers: stored tables, CSV export records, archives and index pages."""

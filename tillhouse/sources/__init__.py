"""Readers and writers: landing tables, the city CSV, review JSON, star CSV exports, synthetic rows."""

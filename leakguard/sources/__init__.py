"""Readers and writers: tables, delivered CSV exports, splits and fitted state."""

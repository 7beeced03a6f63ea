"""Readers and writers: raw grid tables, settings, CSV, gridded files, models, reports."""

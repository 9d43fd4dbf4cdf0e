"""Readers and writers: project tables, export files, CSV stages."""

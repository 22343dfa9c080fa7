"""Readers and writers for the labeled table, JSON feeds, CSV exports and job-maintained tables."""

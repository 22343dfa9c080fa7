"""Analyses of individual calls and their speakers."""

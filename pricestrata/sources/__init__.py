"""Readers for external data: input tables, JSON pages, CSV lines and folders of files."""

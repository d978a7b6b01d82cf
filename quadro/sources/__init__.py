"""Readers: stored tables, CSV lines and files, ZIP archives and portal pages."""

"""Readers for stored tables, symbol files, the CSV archive and the trade service."""

"""Readers for the raw exports, and table writers for files and databases."""

"""Readers for the project's tables and for per-case series files."""

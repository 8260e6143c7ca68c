"""Declared schemas and readers for the landed feeds."""

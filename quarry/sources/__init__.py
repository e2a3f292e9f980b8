"""Readers with declared schemas, and writers for job outputs."""

"""Readers for the retail input tables and writers for job outputs."""

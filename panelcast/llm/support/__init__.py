"""Shared helpers for corpus operators: document columns, array kernels and worker setup."""

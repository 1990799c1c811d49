"""Batch jobs that write tables, files and reports.

Each takes a session, the folder of the input tables and an output folder, and returns its main
result as it was written. Without an output folder, a fresh one on shared storage is used.
"""

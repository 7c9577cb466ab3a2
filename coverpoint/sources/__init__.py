"""Readers for point tables and text files, and storage for job outputs."""

"""Readers for the source tables and writers for the jobs' outputs."""

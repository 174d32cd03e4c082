"""Readers for input tables and files, and shared storage for results."""

"""Readers for raw exports, and storage for pipeline stages and tables."""

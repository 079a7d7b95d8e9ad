"""Readers for source tables."""

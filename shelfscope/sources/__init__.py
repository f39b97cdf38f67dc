"""Readers and writers for input tables, CSV exports, saved results and saved models."""

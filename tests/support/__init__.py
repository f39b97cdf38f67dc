"""Synthetic tables and comparison helpers shared by the tests."""

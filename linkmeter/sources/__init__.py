"""Readers for input tables and packet captures, and idempotent writers for results."""

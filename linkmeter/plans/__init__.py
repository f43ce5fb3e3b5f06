"""Batch jobs and reports.

Each takes a session and the source of its tables, and returns its result. A job that stores
something also takes an ``output`` folder; without one it works in a fresh scratch folder.
"""

"""Structured Streaming jobs that process files as they arrive.

Each job checkpoints under its ``output`` directory and resumes from there on restart. By default
it processes all available input, then stops and returns its result; see ``Pace``.
"""

"""Scalar column expressions used by the operators."""

"""Composed jobs: layer builds over stored tables and the named queries."""

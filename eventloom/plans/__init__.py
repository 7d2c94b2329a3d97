"""Composed batch jobs: read tables, run operators, write tables."""

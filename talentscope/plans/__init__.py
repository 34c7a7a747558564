"""Composed jobs: the cleaning job and the ready-to-run queries."""

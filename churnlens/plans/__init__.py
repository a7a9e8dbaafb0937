"""Composed jobs: the multi-stage plans users run."""

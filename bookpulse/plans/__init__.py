"""Whole jobs: the health check, its resume, and their outputs."""

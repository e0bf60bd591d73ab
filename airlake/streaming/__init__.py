"""Continuous jobs: landing pipes, incremental conform, alert streams."""

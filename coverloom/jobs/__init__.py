"""Batch jobs that compose operators and write the results. All jobs are safe to rerun."""

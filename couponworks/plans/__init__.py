"""Batch jobs that compose operators and models, write the results and log their progress."""

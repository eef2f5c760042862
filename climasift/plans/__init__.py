"""Batch jobs that compose operators into cleaning, training and incremental load pipelines."""

"""Readers and writers: text and CSV folders, Parquet tables, model files and job state."""

"""Batch jobs that read from input paths, write to output paths and report counters."""

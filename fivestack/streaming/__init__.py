"""Incremental jobs that process new files and resume from checkpoints."""

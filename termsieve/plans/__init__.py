"""Batch jobs that compose the operators and handle storage I/O."""

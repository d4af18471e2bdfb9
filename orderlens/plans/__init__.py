"""Batch jobs that read stored inputs, run operators and write the outputs."""

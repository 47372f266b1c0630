"""Batch jobs that load sales from source files through bronze and silver into the star schema."""

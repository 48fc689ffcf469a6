"""Batch jobs that read input paths, persist their results and are safe to rerun if interrupted."""

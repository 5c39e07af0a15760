"""Batch jobs. Each exposes a ``run`` function that takes input and output paths, writes its outputs
and returns a summary read back from them. Every job is safe to rerun after an interruption.
"""

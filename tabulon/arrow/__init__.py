"""Analyses whose inner step is Python code on batches or groups of rows, where built-in functions can't state it."""

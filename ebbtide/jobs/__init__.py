"""Batch jobs that read ``Warehouse`` tables, validate their results and write them.

A failed or interrupted job never leaves a table partially written and is always safe to rerun.
Jobs report to the ``ebbtide`` logger.
"""

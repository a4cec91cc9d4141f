"""Batch jobs. Each takes a catalog and table names, writes its outputs and returns its result.

Jobs are safe to rerun after a failure at any point.
"""

"""Batch entry points. Each takes input and output locations and returns the data it wrote."""

"""Batch jobs that chain the operators layer by layer, and the named queries."""

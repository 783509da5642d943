"""Batch jobs that write data: the warehouse load and its steps, marts and staging tables."""

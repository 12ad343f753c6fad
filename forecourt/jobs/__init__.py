"""Batch jobs. Each reads raw inputs or upstream job outputs and writes its own outputs."""

"""Batch jobs that connect the plans to their input and output stores."""

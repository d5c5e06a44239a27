"""Incremental jobs that process all new data since their last checkpoint and then stop."""

"""Models for prioritizing requests and imputing missing directory data."""

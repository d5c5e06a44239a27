"""Readers for quote service responses, stored as typed tables or raw lines."""

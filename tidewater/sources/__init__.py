"""Readers of stored tables and the warehouse that jobs write to."""

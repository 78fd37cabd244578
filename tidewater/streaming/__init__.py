"""Structured Streaming jobs: incremental loading and regime-change alerts."""

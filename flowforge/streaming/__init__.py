"""Structured Streaming jobs: windows, alerts, sessions and scaling over arriving rows."""

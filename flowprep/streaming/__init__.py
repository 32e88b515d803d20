"""Structured Streaming jobs: process newly arriving files exactly once."""

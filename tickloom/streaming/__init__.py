"""Structured Streaming queries for the collector. Each resumes from its checkpoint."""

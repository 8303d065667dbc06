"""Structured Streaming jobs over the incident feed and incoming export files."""

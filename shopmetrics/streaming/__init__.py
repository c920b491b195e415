"""Structured Streaming jobs over the click topic and the profile topic."""

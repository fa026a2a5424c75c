"""Structured Streaming jobs over survey deliveries and staff amendments."""

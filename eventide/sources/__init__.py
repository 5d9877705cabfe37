"""Readers for the event logs and feeds, and the sinks jobs write to."""

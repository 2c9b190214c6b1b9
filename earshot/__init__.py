"""Spark jobs for usage analytics and data maintenance of a voice-assistant service."""

__version__ = "0.1.0"

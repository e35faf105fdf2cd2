"""Structured Streaming: the live layer over the measurement topic."""

"""Continuous dashboard feeds: typed result streams, JSON messages and the runner."""

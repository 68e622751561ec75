"""Structured Streaming jobs that keep tables of a `Database` up to date."""

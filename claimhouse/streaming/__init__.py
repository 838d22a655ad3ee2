"""Structured Streaming jobs that incrementally update layers and metrics as data arrives."""

"""Structured Streaming jobs that incrementally update tables as passenger data arrives."""

"""Structured Streaming jobs: transcode, load, and windowed live reports."""

"""Structured Streaming jobs that incrementally update warehouse tables from files and requests.

Each job takes a streaming DataFrame and returns a writer, so the caller sets the trigger. No job
uses a watermark: rows arriving days or years late must still count, so state never expires.
"""

"""Batch processing of search requests: name lookup, direct trains, transfers and POIs."""

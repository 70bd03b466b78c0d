"""Resumable end-to-end jobs that each rebuild a set of warehouse tables in dependency order."""

"""Readers for landing files and raw tables, and writers for warehouse tables and exports."""

"""Parse GTFS timetables into typed tables and derive trip paths, modes and service metrics."""

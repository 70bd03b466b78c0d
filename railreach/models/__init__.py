"""Models for imputing missing data: POI families, ridership, running times, punctuality and profiles."""

"""Points of interest (POIs): from JSON-LD files to a geocoded, categorised catalogue."""

"""Station and line master data, ridership, accessibility and punctuality."""

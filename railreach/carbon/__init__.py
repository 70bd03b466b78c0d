"""Emission factors and the CO2 savings of train travel compared with car, coach and plane."""

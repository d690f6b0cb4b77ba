"""Dashboard reports on request categories, volume over time and resolution times."""

"""Models trained on the catalogue."""

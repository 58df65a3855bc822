"""Reusable DataFrame operators with no game-specific logic."""

"""Restartable streaming jobs that incrementally update warehouse tables."""

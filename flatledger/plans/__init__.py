"""Restartable jobs that modify a warehouse, with one commit per step."""

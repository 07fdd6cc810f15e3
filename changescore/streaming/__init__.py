"""Restartable streaming jobs whose results do not depend on batch boundaries."""

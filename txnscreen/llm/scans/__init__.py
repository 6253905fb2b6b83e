"""Scans for what must not be trained on unchecked: licensed text, personal data and secrets."""

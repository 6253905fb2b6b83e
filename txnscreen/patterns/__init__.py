"""Detectors for typologies that span multiple transfers and are missed by per-transfer screening."""

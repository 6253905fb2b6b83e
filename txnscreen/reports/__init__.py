"""Reports on stored decisions, the batch log and the model gateway, plus what-if analyses of the settings."""

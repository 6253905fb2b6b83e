"""Near-duplicate clustering for texts and embeddings."""

"""Hard negative mining from labelled embeddings for contrastive training."""

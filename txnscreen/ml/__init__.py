"""Models trained on labels, LLM answers and embeddings to prioritize reviews and LLM calls."""

"""Document retrieval: pages, chunks, vectors, search, prompts and answers."""

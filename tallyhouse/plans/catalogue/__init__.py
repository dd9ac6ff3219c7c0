"""Product catalogue jobs covering text, embeddings, tags and the category tree."""

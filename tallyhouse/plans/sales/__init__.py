"""Sales jobs covering checkouts, checkout lines and payments."""

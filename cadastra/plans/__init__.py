"""Jobs over the whole registry: each takes (spark, base) and returns a DataFrame."""

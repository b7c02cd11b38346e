"""Near-duplicate detection using weighted MinHash. The entry point is `classes.classify_near_duplicates`."""

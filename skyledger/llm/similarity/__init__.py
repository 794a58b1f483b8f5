"""Near-duplicate detection using the Jaccard similarity of word shingles."""

"""End-to-end jobs: prepare, train, score and their scheduled forms."""

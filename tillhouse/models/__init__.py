"""Models trained on warehouse data to target users and flag activity for review."""

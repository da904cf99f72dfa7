"""Transforms that decode, deduplicate and join staged feeds before loading them into the warehouse."""

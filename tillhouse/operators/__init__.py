"""Reusable DataFrame transformations. All handle skew so that a hot key cannot overload a single task."""

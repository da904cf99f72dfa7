"""Streaming jobs that keep tables up to date.

Records can arrive weeks late and out of order, and none may be dropped, so these jobs do not use watermarks.
"""

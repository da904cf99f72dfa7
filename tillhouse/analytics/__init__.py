"""Warehouse analytics: user segmentation, merchant reports and campaign reports."""

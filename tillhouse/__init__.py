"""Spark pipelines that load a payment wallet's daily feeds into a validated Parquet warehouse and analyze them."""

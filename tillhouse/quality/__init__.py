"""Data quality reports on constraint violations and anomalies in delivered data."""

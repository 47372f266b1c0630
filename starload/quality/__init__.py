"""Data quality reports on missing, duplicate, late and anomalous data in each layer."""

"""Sales analytics: entity resolution, price indexes, forecasts and recommendations."""

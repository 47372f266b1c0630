"""Business reports on branches, dealers, vehicles and time."""

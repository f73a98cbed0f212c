"""Business reports built on the sales fact and dimension tables."""

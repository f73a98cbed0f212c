"""Models trained on sales and catalogue data, each evaluated against a simple baseline."""

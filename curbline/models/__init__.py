"""MLlib demand models and evaluation utilities."""

"""Test helpers: synthetic data, pure-Python reference models and assertions."""

"""Classifiers that predict values missing from the lookup tables."""

"""Weighting, distribution fitting and machine learning models for survey answers."""

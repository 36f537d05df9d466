"""Fitting, validating and evaluating attendance models."""

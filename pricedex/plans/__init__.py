"""Whole jobs and report datasets built from the operators."""

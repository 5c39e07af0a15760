"""Investor behaviour models trained on the cleaned transactions."""

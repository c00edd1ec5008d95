"""Analytical reports on the reconciled films."""

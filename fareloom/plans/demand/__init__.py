"""Demand analysis on the fare panel: products, shares, instruments, and fare and demand models."""

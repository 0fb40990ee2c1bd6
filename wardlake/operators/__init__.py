"""Reusable DataFrame operators for building jobs. All of them handle key skew."""

"""Marketplace order funnel analytics, with customer review analysis to explain drop-off."""

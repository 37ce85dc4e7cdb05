"""Retail loyalty analytics: customer segments, product-group metrics and offers."""

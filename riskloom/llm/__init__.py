"""Operators that turn crawled text into training data: filters, deduplication, tokens, packing."""

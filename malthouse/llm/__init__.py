"""Operators that turn crawled text, pages, dialogues and vectors into training data."""

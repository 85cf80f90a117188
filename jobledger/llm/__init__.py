"""Operators that clean, check and assemble text for training language models."""

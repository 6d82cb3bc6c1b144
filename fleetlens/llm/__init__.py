"""Operators that prepare training text and vectors at corpus scale."""

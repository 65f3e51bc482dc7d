"""Relational operators the warehouse composes its models from."""

"""Warehouse models and jobs built from the readers and operators."""

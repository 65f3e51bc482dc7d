"""Readers: operational inputs, landed feed files, postcode CSV and JDBC."""

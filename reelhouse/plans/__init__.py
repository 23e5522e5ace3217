"""Catalogue jobs composed from the generic operators."""

"""Readers of landed API records, each with an explicit schema."""

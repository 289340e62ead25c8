"""Readers of the raw tables and writers of result tables and model documents."""

"""Readers for the raw and typed market tables, with explicit schemas."""

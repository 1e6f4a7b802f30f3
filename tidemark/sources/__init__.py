"""Readers for the stored tables and documents the jobs start from."""

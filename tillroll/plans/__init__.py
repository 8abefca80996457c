"""Intermediate views of the store that are shared by several jobs."""

"""Readers for the delivered feeds and writers for warehouse tables."""

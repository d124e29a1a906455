"""Batch recommenders and similarity search over tables of requests or users."""

"""Ingestion of raw music service responses into flat tables."""

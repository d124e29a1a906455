"""Exploratory statistics for summaries, histograms, density curves and heat maps."""

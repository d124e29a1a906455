SELECT * EXCLUDE (feature) FROM histogram_bins WHERE feature = 'popularity'

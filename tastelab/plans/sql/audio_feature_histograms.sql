SELECT * FROM histogram_bins WHERE feature <> 'popularity'

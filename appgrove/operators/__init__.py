"""DataFrame-to-DataFrame steps of the cleaning, reporting, feature, model and serving stages."""

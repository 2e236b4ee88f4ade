"""DataFrame-to-DataFrame transformations of the star pipeline."""

"""DataFrame-to-DataFrame transformations. These operators do not publish tables."""

"""DataFrame-to-DataFrame transformations. They do not reference storage paths or manage tables."""

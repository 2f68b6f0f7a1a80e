"""DataFrame-to-DataFrame transformations that neither read from sources nor write to sinks."""

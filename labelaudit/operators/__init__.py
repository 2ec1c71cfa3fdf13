"""DataFrame-to-DataFrame operators of the label audit."""

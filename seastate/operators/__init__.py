"""DataFrame-to-DataFrame operators of the sea-state pipeline."""

"""DataFrame-to-DataFrame building blocks shared by the loaders, reports and streams."""

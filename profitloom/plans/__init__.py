"""End-to-end pipelines that read the raw sources once and publish a complete set of outputs."""

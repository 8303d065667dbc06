"""Low-cost approximate aggregations using sketches and samples."""

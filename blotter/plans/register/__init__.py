"""Jobs that build and incrementally update stored tables."""

"""Jobs that detect and profile spatial hotspots."""

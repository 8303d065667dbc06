"""Jobs that filter, encode, sample and validate the incident table."""

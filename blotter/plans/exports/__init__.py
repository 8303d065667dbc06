"""Jobs that read, validate, sample, encode and publish CSV exports."""

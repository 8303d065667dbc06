"""Exact count reports by offense type, location and time."""

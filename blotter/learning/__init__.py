"""Training, inference and evaluation for spatial clustering models and offense type classifiers."""

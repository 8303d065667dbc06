"""Jobs that train, apply and evaluate offense type classifiers."""

"""Models trained on labelled pairs, probe history and previous repairs."""

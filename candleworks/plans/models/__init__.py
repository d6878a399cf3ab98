"""Models trained on the data lake. Features are point-in-time correct: they use only past data, with no look-ahead."""

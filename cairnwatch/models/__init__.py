"""Train, evaluate, persist and apply the risk classifier and the climate clustering model."""

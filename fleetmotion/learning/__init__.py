"""Models trained on the readings. Fitting is distributed; only parameters are ever collected."""

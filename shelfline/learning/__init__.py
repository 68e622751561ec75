"""Models that impute or validate feed values. Training and scoring both run on Spark."""

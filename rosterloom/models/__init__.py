"""Models for imputing missing roster values and forecasting. Training and scoring run on Spark."""

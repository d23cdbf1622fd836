"""Training, tuning, persistence and scoring for the failure model."""

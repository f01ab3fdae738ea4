"""Training, tuning, ensembling and explainability for the delay models."""

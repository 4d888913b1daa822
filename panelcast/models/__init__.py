"""Training, validation, tuning, scoring and explanation of models that predict who will apply next month."""

"""Binary classifiers that train on the full dataset and fit all folds at once."""

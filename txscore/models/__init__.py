"""Model training, tuning and persistence. Rows stay on the executors; only aggregates and models are collected."""

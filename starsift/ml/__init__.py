"""Estimators and models. Each one learns only from the DataFrame passed to `fit`."""

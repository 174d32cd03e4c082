"""Fitted models: feature scaling, oversampling, forecasters, climate clustering, classifiers and the alert model."""

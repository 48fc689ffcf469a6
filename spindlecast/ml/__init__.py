"""Lifetime regressors on MLlib: feature encoding, model search, boosting and ensembles."""

"""Salary models, principal component analysis, clustering and model selection."""

"""Distributed learners, and the validation, tuning and feature selection built on them."""

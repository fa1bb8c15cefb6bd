"""Preprocessing, training and evaluation for landing classifiers.

The package operates on *examples*: DataFrames with a unique ``row_id``, ``features`` (an array of
doubles) and a ``class`` of 0 or 1. Linear models are trained with MLlib. A hyperparameter search
needs hundreds of kernel machines and trees, so these share passes over the data and tasks return
only aggregated sums.
"""

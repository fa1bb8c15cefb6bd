"""Landing prediction: prepare training data, then fit, tune and compare classifiers.

Unless documented otherwise, each job uses only valid training rows (class 0 or 1 and all features
finite), standardizes them to z-scores over the full dataset, and holds out 20% as the test set.
"""

"""Shared test helpers: fixture tables, assertions and slow but simple reference implementations."""

"""Test data and Python reference implementations of jobs that cannot be expressed in SQL."""

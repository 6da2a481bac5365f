"""Small NumPy models and solvers whose size is independent of the corpus size."""

"""DataFrame operators: cleaning, de-duplication, leakage probes, splitting,
feature fitting and transformation, and evaluation."""

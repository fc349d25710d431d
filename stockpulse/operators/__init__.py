"""Table-level operators: pure DataFrame -> DataFrame functions."""

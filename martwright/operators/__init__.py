"""Generic, skew-tolerant DataFrame operators: none needs all rows of a key to fit in one task."""

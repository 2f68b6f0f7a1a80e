"""Query plan patterns shared by the operators, each robust to skewed keys."""

"""Query plan utilities shared by the operators: lineage truncation, global ordering and skew handling."""

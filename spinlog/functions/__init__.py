"""Column expressions shared by the analyses (calendar keys, rounding, text)."""

"""Column expressions for parsing untrusted text, exact rounding and calendar keys."""

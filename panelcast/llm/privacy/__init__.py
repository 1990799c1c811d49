"""Detection and redaction of PII and the terms that could disclose it."""

"""Training, persistence, scoring and evaluation of the remaining useful life (RUL) and failure models."""

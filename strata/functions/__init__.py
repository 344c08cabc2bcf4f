"""Column expressions: parsing raw text, cleaning codes and repairing amounts."""

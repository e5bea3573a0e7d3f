"""Column expressions: text cleanup, contact rules, lenient parsing."""

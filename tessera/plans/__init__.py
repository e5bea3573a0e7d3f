"""The jobs: draws, audience, payments, generation, contacts, school."""

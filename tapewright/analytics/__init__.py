"""Market analytics over price staging and the provider's bar history."""

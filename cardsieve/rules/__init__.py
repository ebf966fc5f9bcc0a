"""The four fraud rules and the owner and city lookups they depend on."""

"""DataFrame transformations. Each one processes any number of ledgers at once."""

"""Price book pipeline: prices, promotions and units sold for each item in the tracked shops."""

"""The property market: sales, house prices, unsold homes and new launches."""

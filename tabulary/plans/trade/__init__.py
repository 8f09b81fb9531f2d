"""External trade, by border point and by commodity and country."""

"""DataFrame-to-DataFrame operators, one module per area of the card system."""

"""Address matching and customer entity resolution."""

"""Build the link graph and postcode dictionary from fetched folder pages."""

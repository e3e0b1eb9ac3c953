"""Load the keyed company table from fetched pages or extracted rows."""

"""Reports on stored companies: financials, entity resolution and change history."""

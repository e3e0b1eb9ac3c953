"""Machine learning models that impute missing values in the company table and help fix extraction errors."""

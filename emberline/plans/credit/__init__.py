"""Jobs that process applications, customers and their credit scores."""

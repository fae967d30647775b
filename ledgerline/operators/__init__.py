"""DataFrame operators: cleaning, sales, quality, insights, retrieval and query surface."""

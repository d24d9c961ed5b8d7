"""Planning: which pages each extraction request must fetch."""

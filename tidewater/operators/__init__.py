"""DataFrame operators: cleaning, features, loading, checks, reshaping and regimes."""

"""DataFrame transformations for any table with numeric features and a class label."""

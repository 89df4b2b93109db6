SELECT * FROM usage_features

"""Customer-retention analytics on Spark: cleaning, RFM features, segments, churn models and reports."""

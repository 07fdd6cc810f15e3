"""The churn model: encoding, training, scoring and the reports built on it."""

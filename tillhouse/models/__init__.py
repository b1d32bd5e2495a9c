"""Models trained on the fact table for imputation, forecasting and invoice anomaly detection."""

"""Statistical and ML models for forecasting, imputation, break detection and fault scoring."""

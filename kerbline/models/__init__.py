"""ML jobs trained on the event history: forecasting, clustering, classification and imputation."""

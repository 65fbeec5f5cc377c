"""Machine learning jobs: deterioration risk, patient segmentation and volume forecasting."""

"""Models for segmentation, prediction, forecasting and account matching."""

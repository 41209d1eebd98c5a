"""Models trained on the logs: rule and layout suggestions, forecasting and segmentation."""

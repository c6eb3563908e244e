"""Models trained on telemetry: segmentation, forecasting, fault scoring and outage prediction."""

"""Statistical models for meter readings: scoring, forecasting, segmentation and recommendations."""

"""Machine learning jobs on billing history: risk scoring, forecasting, segmentation and uplift."""

"""Model-based telemetry reports: predictions, segmentation, error templates and root causes."""

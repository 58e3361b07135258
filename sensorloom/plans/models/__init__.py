"""Models trained on stored readings: regression, forecasting, clustering and fault scoring."""

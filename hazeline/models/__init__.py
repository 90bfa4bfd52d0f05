"""AQI regression models on the twelve features: training, scoring, saving and loading."""

"""Model training for user clusters, offer themes, and two click predictors."""

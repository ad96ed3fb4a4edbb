"""Column functions shared by the models: exact rounding and date conversions."""

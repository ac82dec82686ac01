"""Business operators: DataFrame -> DataFrame functions over the source tables."""

"""Named analyses: DataFrame in, DataFrame out, one module per dataset."""

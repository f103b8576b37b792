"""Reports on input data and job outputs, for analysts and data stewards."""

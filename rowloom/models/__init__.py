"""Matrix decompositions and linear models, fitted with distributed passes over the data on Spark."""

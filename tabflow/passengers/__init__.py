"""Tables, features and models specific to passenger data. Functions in this package take and return DataFrames."""

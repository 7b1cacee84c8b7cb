"""Column functions: lenient number reading, path facts and score ranges."""

"""Clean and merge raw flight, weather and airport data into train and test sets."""

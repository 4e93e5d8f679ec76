"""Machine learning models trained on trips: demand drivers, trip duration, rider profiles and station similarity."""

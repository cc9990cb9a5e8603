"""Models trained on scraped listings. Feature extraction, training and scoring all run on Spark."""

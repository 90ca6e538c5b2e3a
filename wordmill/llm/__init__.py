"""Preparation of training data for language models: cleaning, deduplication, mixing,
formatting, packing and search, each as a Spark job over tables of any size."""

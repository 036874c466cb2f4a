"""Spark-native enrichment and search over tables of reviews, products, FAQs and chats."""

__version__ = "0.1.0"

"""Training-data operators: Spark jobs that clean, score, order and format text corpora."""

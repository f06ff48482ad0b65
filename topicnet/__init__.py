"""topicnet: co-occurrence networks of labelled records, built and analysed on Spark."""

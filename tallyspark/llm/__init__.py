"""Preparation of text for training language models: repeated text, near copies,
benchmark leaks, personal data, toxicity, source mixing, chat templates, web
archives and vector search, each as one Spark job over whole tables."""

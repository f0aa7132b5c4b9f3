"""Text preparation for language-model training: filters, deduplication,
tokenisation and compact token files, each a Spark job over whole documents."""

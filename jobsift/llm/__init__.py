"""Operators for building language-model training data: archives, quality,
language, licences, mixing, duplicates, page text, benchmark leaks and
language-model scores, as Spark jobs over tables of texts."""

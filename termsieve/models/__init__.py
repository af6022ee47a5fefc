"""Feature vectors, classifiers, clustering and topic models built on the term dictionary."""
